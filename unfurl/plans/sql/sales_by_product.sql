-- Sold quantity and amount per product and currency over current active orders.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1), l AS (SELECT deal_id, currency_code, unnest(products) AS l FROM cur WHERE upper(state) = 'A')
SELECT l.product_id AS product_id, currency_code, count(DISTINCT deal_id) AS n_orders, count(*) AS n_lines,
       sum(l.quantity) AS quantity, CAST(coalesce(sum(CAST(round(l.amount * 100) AS BIGINT)), 0) AS BIGINT) AS amount_cents
FROM l WHERE l IS NOT NULL GROUP BY 1, 2
