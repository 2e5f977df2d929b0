-- Null share of every column after the latest run's first-per-deal and active filter.
WITH latest AS (SELECT DISTINCT * FROM order_docs WHERE run_date = (SELECT max(run_date) FROM order_docs)),
firsts AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY window_no, pos) = 1),
kept AS (SELECT * FROM firsts WHERE upper(state) = 'A' OR NOT EXISTS (SELECT 1 FROM firsts WHERE upper(state) = 'A'))
SELECT column_name, n_null / n_rows AS null_share, n_null / n_rows >= 0.99 AS dropped FROM (
  UNPIVOT (SELECT count(*) AS n_rows, count(*) FILTER (WHERE deal_id IS NULL) AS deal_id, count(*) FILTER (WHERE run_date IS NULL) AS run_date, count(*) FILTER (WHERE window_no IS NULL) AS window_no, count(*) FILTER (WHERE pos IS NULL) AS pos, count(*) FILTER (WHERE filial_id IS NULL) AS filial_id, count(*) FILTER (WHERE deal_no IS NULL) AS deal_no, count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE deal_date IS NULL) AS deal_date, count(*) FILTER (WHERE delivery_date IS NULL) AS delivery_date, count(*) FILTER (WHERE person_id IS NULL) AS person_id, count(*) FILTER (WHERE sales_manager_id IS NULL) AS sales_manager_id, count(*) FILTER (WHERE price_type_id IS NULL) AS price_type_id, count(*) FILTER (WHERE currency_code IS NULL) AS currency_code, count(*) FILTER (WHERE total_amount IS NULL) AS total_amount, count(*) FILTER (WHERE note IS NULL) AS note, count(*) FILTER (WHERE external_ref IS NULL) AS external_ref, count(*) FILTER (WHERE customer IS NULL) AS customer, count(*) FILTER (WHERE products IS NULL) AS products, count(*) FILTER (WHERE tags IS NULL) AS tags, count(*) FILTER (WHERE modified_on IS NULL) AS modified_on FROM kept)
  ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
