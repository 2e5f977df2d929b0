-- Current orders whose stated total differs from their lines.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1), c AS (SELECT deal_id, filial_id, CAST(round(total_amount * 100) AS BIGINT) AS stated_cents,
                 CAST(coalesce((SELECT sum(CAST(round(l.amount * 100) AS BIGINT)) FROM (SELECT unnest(products) AS l) WHERE l IS NOT NULL), 0) AS BIGINT) AS lines_cents FROM cur)
SELECT * FROM c WHERE stated_cents IS NULL OR stated_cents <> lines_cents
