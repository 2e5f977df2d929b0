-- Order rows whose order date text is null or unreadable, with the reason.
WITH d AS (SELECT DISTINCT filial_id, run_date, window_no, pos, deal_id, deal_date FROM order_docs)
SELECT * FROM (
  SELECT *, CASE WHEN deal_date IS NULL THEN 'null' WHEN deal_date = '' THEN 'empty'
                 WHEN CASE WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%d.%m.%Y %H:%M'), try_strptime(deal_date, '%d.%m.%Y %H:%M:%S'), try_strptime(deal_date, '%Y-%m-%d')) END IS NOT NULL THEN NULL
                 WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?')
                   OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN 'bad_calendar'
                 ELSE 'bad_format' END AS reason FROM d)
WHERE reason IS NOT NULL
