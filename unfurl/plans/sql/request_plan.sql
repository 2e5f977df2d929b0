-- Dated entities times 30-day windows from 2023-01-01 to 2026-06-01, plus one request per snapshot entity.
WITH w AS (SELECT CAST(i + 1 AS INTEGER) AS window_no, CAST(DATE '2023-01-01' + CAST(i * 30 AS INTEGER) AS DATE) AS date_begin,
                  CAST(least(DATE '2023-01-01' + CAST(i * 30 + 29 AS INTEGER), DATE '2026-06-01') AS DATE) AS date_end
           FROM range(0, CAST(floor((DATE '2026-06-01' - DATE '2023-01-01') / 30) AS BIGINT) + 1) t(i))
SELECT entity, window_no, date_begin, date_end, url FROM endpoints, w WHERE need_date
UNION ALL
SELECT entity, NULL, NULL, NULL, url FROM endpoints WHERE NOT need_date
