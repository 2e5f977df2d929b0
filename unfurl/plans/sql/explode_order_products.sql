-- Non-null products elements of every distinct order row, linked by deal_id.
WITH d AS (SELECT DISTINCT * FROM order_docs),
e AS (SELECT filial_id, run_date, window_no, pos, deal_id AS order_row_id,
             unnest(range(0, len(products))) AS elem_pos, unnest(products) AS l FROM d)
SELECT filial_id, run_date, window_no, pos, CAST(elem_pos AS INTEGER) AS elem_pos, order_row_id,
       l.line_no, l.product_id, l.product_code, l.quantity, l.price, l.amount
FROM e WHERE l IS NOT NULL
