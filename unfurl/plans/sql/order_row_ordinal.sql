-- Dense 0-based position of the latest run's cleaned orders.
WITH latest AS (SELECT DISTINCT * FROM order_docs WHERE run_date = (SELECT max(run_date) FROM order_docs)),
firsts AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY window_no, pos) = 1),
kept AS (SELECT * FROM firsts WHERE upper(state) = 'A' OR NOT EXISTS (SELECT 1 FROM firsts WHERE upper(state) = 'A'))
SELECT deal_id, row_number() OVER (ORDER BY filial_id, window_no, pos) - 1 AS ordinal FROM kept
