-- Rows after each cleaning step of the latest order sync.
WITH latest AS (SELECT DISTINCT * FROM order_docs WHERE run_date = (SELECT max(run_date) FROM order_docs)),
firsts AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY window_no, pos) = 1),
kept AS (SELECT * FROM firsts WHERE upper(state) = 'A' OR NOT EXISTS (SELECT 1 FROM firsts WHERE upper(state) = 'A')),
lines AS (SELECT l FROM (SELECT unnest(products) AS l FROM kept) WHERE l IS NOT NULL),
charges AS (SELECT c FROM (SELECT unnest(l.charges) AS c FROM lines) WHERE c IS NOT NULL)
SELECT 'fetched' AS step, count(*) AS rows FROM latest
UNION ALL SELECT 'first_per_key', count(*) FROM firsts
UNION ALL SELECT 'active', count(*) FROM kept
UNION ALL SELECT 'orders', count(*) FROM kept
UNION ALL SELECT 'order_products', count(*) FROM lines
UNION ALL SELECT 'order_products_charges', count(*) FROM charges
