-- Sent window bounds against the two trailing windows of each run.
WITH d AS (SELECT DISTINCT * FROM api_responses WHERE window_no IS NOT NULL),
x AS (SELECT response_id,
        CAST(CASE window_no WHEN 1 THEN run_date - 30 WHEN 2 THEN run_date END AS DATE) AS expected_begin,
        CAST(CASE window_no WHEN 1 THEN run_date - 1 WHEN 2 THEN run_date END AS DATE) AS expected_end,
        CAST(CASE WHEN regexp_full_match(date_begin, '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(date_begin, '%d.%m.%Y') END AS DATE) AS sent_begin,
        CAST(CASE WHEN regexp_full_match(date_end, '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(date_end, '%d.%m.%Y') END AS DATE) AS sent_end
      FROM d)
SELECT *, coalesce(sent_begin = expected_begin AND sent_end = expected_end, false) AS ok FROM x
