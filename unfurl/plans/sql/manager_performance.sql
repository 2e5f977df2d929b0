-- Per sales manager over current orders.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1), c AS (SELECT sales_manager_id, upper(state) = 'A' AS active, coalesce((SELECT sum(CAST(round(l.amount * 100) AS BIGINT)) FROM (SELECT unnest(products) AS l) WHERE l IS NOT NULL), 0) AS cents FROM cur)
SELECT sales_manager_id, count(*) AS n_orders, count(*) FILTER (WHERE active) AS n_active,
       count(*) FILTER (WHERE active) / count(*) AS active_share,
       CAST(coalesce(sum(cents) FILTER (WHERE active), 0) AS BIGINT) AS active_cents
FROM c GROUP BY 1
