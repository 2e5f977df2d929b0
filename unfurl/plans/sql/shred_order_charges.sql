-- Charges of every order line, linked to the line by its position.
WITH d AS (SELECT DISTINCT * FROM order_docs),
l AS (SELECT filial_id, run_date, window_no, pos, unnest(range(0, len(products))) AS elem_pos, unnest(products) AS line FROM d),
c AS (SELECT filial_id, run_date, window_no, pos, elem_pos, unnest(range(0, len(line.charges))) AS charge_pos,
             unnest(line.charges) AS ch FROM l WHERE line IS NOT NULL)
SELECT filial_id, run_date, window_no, pos, CAST(elem_pos AS INTEGER) AS elem_pos, CAST(charge_pos AS INTEGER) AS charge_pos,
       ch.kind, ch.rate, ch.amount FROM c WHERE ch IS NOT NULL
