-- Per address and UTC day of the report instant: statistics and hours from distinct instants.
WITH r AS (
  SELECT *, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL)
SELECT hex AS icao, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day,
  max(CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END) AS max_altitude_baro,
  max(CASE WHEN NOT isnan(gs) THEN gs END) AS max_ground_speed,
  bool_or(coalesce(emergency <> 'none', false)) AS had_emergency,
  CAST(printf('%.2f', count(DISTINCT instant) * 5 / 3600.0) AS DOUBLE) AS hours_flown
FROM r WHERE instant IS NOT NULL GROUP BY 1, 2
