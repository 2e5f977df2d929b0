-- Days from order date to first landing.
WITH f AS (SELECT * FROM order_docs
           QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date, window_no, pos) = 1)
SELECT CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%d.%m.%Y %H:%M'), try_strptime(deal_date, '%d.%m.%Y %H:%M:%S'), try_strptime(deal_date, '%Y-%m-%d')) END AS DATE), run_date) AS INTEGER) AS lag_days, count(*) AS n_orders
FROM f GROUP BY 1
