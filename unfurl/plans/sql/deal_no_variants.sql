-- Order numbers that differ only by case or surrounding white space within a branch.
WITH d AS (SELECT DISTINCT * FROM order_docs WHERE deal_no IS NOT NULL),
n AS (SELECT filial_id, upper(regexp_replace(deal_no, '^\s+|\s+$', '', 'g')) AS norm_no, deal_no, deal_id FROM d)
SELECT filial_id, norm_no, count(DISTINCT deal_no) AS n_texts, count(DISTINCT deal_id) AS n_deals,
       list_sort(list(DISTINCT deal_no)) AS texts
FROM n GROUP BY 1, 2 HAVING count(DISTINCT deal_no) > 1 OR count(DISTINCT deal_id) > 1
