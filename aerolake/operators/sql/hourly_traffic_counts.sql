-- Distinct addresses, reports and snapshot files per UTC hour.
SELECT make_timestamp(CAST(floor(now / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
  count(DISTINCT hex) AS aircraft, count(*) AS reports, count(DISTINCT source_file) AS snapshots
FROM observations WHERE hex IS NOT NULL AND now > 0 GROUP BY 1
