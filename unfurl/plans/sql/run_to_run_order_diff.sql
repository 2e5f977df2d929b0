-- Orders added, removed, changed and unchanged between consecutive runs of each branch.
WITH d AS (SELECT DISTINCT * FROM order_docs),
v AS (SELECT filial_id, run_date, deal_id, (deal_id, filial_id, deal_no, state, deal_date, delivery_date, person_id, sales_manager_id, price_type_id, currency_code, total_amount, note, external_ref, customer, products, tags, modified_on) AS content FROM d
      QUALIFY row_number() OVER (PARTITION BY filial_id, run_date, deal_id ORDER BY window_no, pos) = 1),
runs AS (SELECT filial_id, run_date, lag(run_date) OVER (PARTITION BY filial_id ORDER BY run_date) AS prev_run_date
         FROM (SELECT DISTINCT filial_id, run_date FROM d)),
pairs AS (SELECT * FROM runs WHERE prev_run_date IS NOT NULL),
cur AS (SELECT p.filial_id, p.run_date, v.deal_id, v.content FROM pairs p JOIN v ON v.filial_id = p.filial_id AND v.run_date = p.run_date),
prv AS (SELECT p.filial_id, p.run_date, v.deal_id, v.content FROM pairs p JOIN v ON v.filial_id = p.filial_id AND v.run_date = p.prev_run_date),
m AS (SELECT cur.filial_id, cur.run_date, prv.deal_id IS NULL AS added,
             prv.deal_id IS NOT NULL AND cur.content IS DISTINCT FROM prv.content AS changed
      FROM cur LEFT JOIN prv USING (filial_id, run_date, deal_id)),
r AS (SELECT filial_id, run_date, count(*) AS n_removed FROM (SELECT * FROM prv ANTI JOIN cur USING (filial_id, run_date, deal_id)) GROUP BY ALL),
a AS (SELECT filial_id, run_date, count(*) FILTER (WHERE added) AS n_added, count(*) FILTER (WHERE changed) AS n_changed,
             count(*) FILTER (WHERE NOT added AND NOT changed) AS n_unchanged FROM m GROUP BY ALL)
SELECT p.filial_id, p.run_date, p.prev_run_date, coalesce(a.n_added, 0) AS n_added, coalesce(r.n_removed, 0) AS n_removed,
       coalesce(a.n_changed, 0) AS n_changed, coalesce(a.n_unchanged, 0) AS n_unchanged
FROM pairs p LEFT JOIN a USING (filial_id, run_date) LEFT JOIN r USING (filial_id, run_date)
