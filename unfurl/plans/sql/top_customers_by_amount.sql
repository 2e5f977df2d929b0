-- Ten largest customers per currency by active order amount.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1), p AS (SELECT currency_code, person_id, CAST(sum(coalesce((SELECT sum(CAST(round(l.amount * 100) AS BIGINT)) FROM (SELECT unnest(products) AS l) WHERE l IS NOT NULL), 0)) AS BIGINT) AS amount_cents, count(*) AS n_orders
                 FROM cur WHERE upper(state) = 'A' AND person_id IS NOT NULL AND currency_code IS NOT NULL GROUP BY 1, 2)
SELECT currency_code, CAST(rank AS INTEGER) AS rank, person_id, amount_cents, n_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY amount_cents DESC, person_id) AS rank FROM p)
WHERE rank <= 10
