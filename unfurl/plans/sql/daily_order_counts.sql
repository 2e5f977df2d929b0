-- Current orders per order day, all and active.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1)
SELECT CAST(CASE WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%d.%m.%Y %H:%M'), try_strptime(deal_date, '%d.%m.%Y %H:%M:%S'), try_strptime(deal_date, '%Y-%m-%d')) END AS DATE) AS deal_day, count(*) AS n_orders,
       count(*) FILTER (WHERE upper(state) = 'A') AS n_active
FROM cur GROUP BY 1
