-- Versions and state moves of every order across its landings.
WITH d AS (SELECT DISTINCT * FROM order_docs),
s AS (SELECT deal_id, state, (deal_id, filial_id, deal_no, state, deal_date, delivery_date, person_id, sales_manager_id, price_type_id, currency_code, total_amount, note, external_ref, customer, products, tags, modified_on) AS content,
             row_number() OVER w AS rn, lag(state) OVER w AS prev_state
      FROM d WINDOW w AS (PARTITION BY deal_id ORDER BY run_date, window_no, pos))
SELECT deal_id, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       first(state ORDER BY rn) AS first_state, last(state ORDER BY rn) AS last_state,
       count(*) FILTER (WHERE rn > 1 AND state IS DISTINCT FROM prev_state) AS n_state_changes
FROM s GROUP BY deal_id
