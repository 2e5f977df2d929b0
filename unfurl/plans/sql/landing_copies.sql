-- Rows, distinct rows and copies per landing table and run.
SELECT 'api_responses' AS table_name, run_date, count(*) AS n_rows, count(DISTINCT response_id) AS n_distinct,
       count(*) - count(DISTINCT response_id) AS n_copies
FROM api_responses GROUP BY run_date
UNION ALL
SELECT 'order_docs', run_date, count(*), count(DISTINCT (filial_id, run_date, window_no, pos)),
       count(*) - count(DISTINCT (filial_id, run_date, window_no, pos))
FROM order_docs GROUP BY run_date
