-- Current version of every order over all runs, with first run and number of distinct landings.
WITH d AS (SELECT DISTINCT * FROM order_docs),
agg AS (SELECT deal_id, min(run_date) AS first_run_date, count(*) AS n_landings FROM d GROUP BY deal_id),
cur AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1)
SELECT cur.deal_id, filial_id, state, deal_date, person_id, total_amount, run_date AS last_run_date, first_run_date, n_landings
FROM cur JOIN agg USING (deal_id)
