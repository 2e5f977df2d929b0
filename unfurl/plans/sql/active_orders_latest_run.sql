-- Latest run's distinct order rows, active only when any is active.
WITH latest AS (SELECT DISTINCT * FROM order_docs WHERE run_date = (SELECT max(run_date) FROM order_docs))
SELECT filial_id, window_no, pos, deal_id, state FROM latest
WHERE upper(state) = 'A' OR NOT EXISTS (SELECT 1 FROM latest WHERE upper(state) = 'A')
