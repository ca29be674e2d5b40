-- Reports and distinct addresses per one-degree cell and UTC hour.
SELECT make_timestamp(CAST(floor(now / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
  CAST(floor(lat) AS BIGINT) AS cell_lat, CAST(floor(lon) AS BIGINT) AS cell_lon,
  count(*) AS reports, count(DISTINCT hex) AS aircraft
FROM observations WHERE lat IS NOT NULL AND lon IS NOT NULL AND now > 0 GROUP BY 1, 2, 3
