-- Latest run's active orders per price type, lines joined back to their orders.
WITH latest AS (
  SELECT DISTINCT * FROM order_docs WHERE run_date = (SELECT max(run_date) FROM order_docs)
), firsts AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY window_no, pos) = 1
), kept AS (
  SELECT * FROM firsts
  WHERE upper(state) = 'A' OR NOT EXISTS (SELECT 1 FROM firsts WHERE upper(state) = 'A')
), lines AS (
  SELECT deal_id AS order_row_id, count(*) AS n_lines,
         sum(CAST(round(l.amount * 100) AS BIGINT)) AS cents
  FROM (SELECT deal_id, unnest(products) AS l FROM kept) WHERE l IS NOT NULL GROUP BY 1
)
SELECT price_type_id, count(*) AS order_count,
       CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS line_count,
       CAST(coalesce(sum(cents), 0) AS BIGINT) AS amount_cents
FROM kept LEFT JOIN lines ON order_row_id = deal_id
GROUP BY price_type_id
