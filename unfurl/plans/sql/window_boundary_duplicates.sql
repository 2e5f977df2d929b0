-- Orders in both windows of a run and whether the first copies agree.
WITH d AS (SELECT DISTINCT * FROM order_docs),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY filial_id, run_date, deal_id, window_no ORDER BY pos) = 1)
SELECT a.filial_id, a.run_date, a.deal_id,
       (a.deal_no, a.state, a.deal_date, a.delivery_date, a.person_id, a.sales_manager_id, a.price_type_id, a.currency_code,
        a.total_amount, a.note, a.external_ref, a.customer, a.products, a.tags, a.modified_on)
       IS NOT DISTINCT FROM
       (b.deal_no, b.state, b.deal_date, b.delivery_date, b.person_id, b.sales_manager_id, b.price_type_id, b.currency_code,
        b.total_amount, b.note, b.external_ref, b.customer, b.products, b.tags, b.modified_on) AS same_content
FROM f a JOIN f b ON a.filial_id = b.filial_id AND a.run_date = b.run_date AND a.deal_id = b.deal_id
WHERE a.window_no = 1 AND b.window_no = 2
