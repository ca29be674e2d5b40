-- Hours per address and UTC day from all distinct instants and from airborne ones only.
WITH r AS (
  SELECT hex AS icao, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant,
    alt_baro IS NOT NULL AND alt_baro <> 'ground' AS up
  FROM observations WHERE hex IS NOT NULL)
SELECT icao, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day,
  CAST(printf('%.2f', count(DISTINCT instant) * 5 / 3600.0) AS DOUBLE) AS hours_flown,
  CAST(printf('%.2f', count(DISTINCT CASE WHEN up THEN instant END) * 5 / 3600.0) AS DOUBLE) AS airborne_hours
FROM r WHERE instant IS NOT NULL GROUP BY 1, 2
