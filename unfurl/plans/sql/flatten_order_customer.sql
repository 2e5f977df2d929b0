-- Customer object flattened to path-named columns.
SELECT DISTINCT filial_id, run_date, window_no, pos, deal_id, customer.id AS customer_id,
       customer.name AS customer_name, customer.tin AS customer_tin,
       customer.region.code AS customer_region_code, customer.region.name AS customer_region_name
FROM order_docs
