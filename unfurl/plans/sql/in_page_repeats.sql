-- Orders repeated at several positions of one window's response.
SELECT filial_id, run_date, window_no, deal_id, count(DISTINCT pos) AS n_positions, min(pos) AS first_pos
FROM order_docs GROUP BY ALL HAVING count(DISTINCT pos) > 1
