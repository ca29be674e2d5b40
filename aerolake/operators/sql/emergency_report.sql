-- Aircraft-days with a declared emergency: sorted codes, first and last instant, reports.
WITH r AS (
  SELECT hex, emergency, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL AND emergency IS NOT NULL AND emergency <> 'none')
SELECT hex, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day,
  list_sort(list_distinct(list(emergency))) AS codes, min(instant) AS first_time, max(instant) AS last_time,
  count(*) AS reports
FROM r WHERE instant IS NOT NULL GROUP BY 1, 2
