-- Day-first order and delivery dates as timestamps.
SELECT DISTINCT filial_id, run_date, window_no, pos, CASE WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%d.%m.%Y %H:%M'), try_strptime(deal_date, '%d.%m.%Y %H:%M:%S'), try_strptime(deal_date, '%Y-%m-%d')) END AS deal_ts, CASE WHEN regexp_full_match(delivery_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(delivery_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(delivery_date, '%d.%m.%Y'), try_strptime(delivery_date, '%d.%m.%Y %H:%M'), try_strptime(delivery_date, '%d.%m.%Y %H:%M:%S'), try_strptime(delivery_date, '%Y-%m-%d')) END AS delivery_ts
FROM order_docs
