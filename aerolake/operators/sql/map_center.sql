-- Mean position per snapshot file, (0, 0) when either coordinate has no value.
SELECT source_file,
  CASE WHEN avg(lat) IS NOT NULL AND avg(lon) IS NOT NULL THEN avg(lat) ELSE 0.0 END AS center_lat,
  CASE WHEN avg(lat) IS NOT NULL AND avg(lon) IS NOT NULL THEN avg(lon) ELSE 0.0 END AS center_lon,
  count(*) AS reports
FROM observations GROUP BY source_file
