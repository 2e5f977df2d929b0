-- Embedded customer object as JSON text with null fields kept.
SELECT DISTINCT filial_id, run_date, window_no, pos, CASE WHEN customer IS NOT NULL THEN to_json(customer)::VARCHAR END AS customer_json
FROM order_docs
