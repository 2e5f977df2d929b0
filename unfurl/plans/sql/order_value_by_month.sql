-- Current active orders per month and currency.
WITH cur AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY run_date DESC, window_no DESC, pos DESC) = 1), c AS (SELECT date_trunc('month', CAST(CASE WHEN regexp_full_match(deal_date, '(\d{1,2})\.(\d{1,2})\.(\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') OR regexp_full_match(deal_date, '\d{4}-\d{2}-\d{2}') THEN coalesce(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%d.%m.%Y %H:%M'), try_strptime(deal_date, '%d.%m.%Y %H:%M:%S'), try_strptime(deal_date, '%Y-%m-%d')) END AS DATE)) AS month, currency_code,
                 (SELECT count(*) FROM (SELECT unnest(products) AS l) WHERE l IS NOT NULL) AS n_lines,
                 coalesce((SELECT sum(CAST(round(l.amount * 100) AS BIGINT)) FROM (SELECT unnest(products) AS l) WHERE l IS NOT NULL), 0) AS cents
                 FROM cur WHERE upper(state) = 'A')
SELECT CAST(month AS DATE) AS month, currency_code, count(*) AS order_count,
       CAST(sum(n_lines) AS BIGINT) AS line_count, CAST(sum(cents) AS BIGINT) AS amount_cents
FROM c GROUP BY 1, 2
