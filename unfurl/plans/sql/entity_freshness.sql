-- Latest run and latest fully answered run per branch and entity.
WITH s AS (SELECT filial_id, run_date, entity, window_no,
                  bool_or(coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body), false)) AS answered
           FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL),
r AS (SELECT filial_id, entity, run_date, bool_and(answered) AS complete FROM s GROUP BY ALL)
SELECT filial_id, entity, max(run_date) AS last_run_date, max(run_date) FILTER (WHERE complete) AS last_complete_run,
       count(*) FILTER (WHERE NOT complete) AS incomplete_runs,
       CAST(date_diff('day', max(run_date) FILTER (WHERE complete), max(run_date)) AS INTEGER) AS days_behind
FROM r GROUP BY ALL
