-- Flights per address split at pauses longer than 1,800 seconds.
WITH r AS (
  SELECT DISTINCT hex, source_file, pos, alt_baro, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(instant) OVER w IS NULL OR instant - lag(instant) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM r WHERE instant IS NOT NULL WINDOW w AS (PARTITION BY hex ORDER BY instant)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY hex ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS flight_no FROM g)
SELECT hex, CAST(flight_no AS BIGINT) AS flight_no, min(instant) AS start_time, max(instant) AS end_time,
  count(*) AS reports,
  max(CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END) AS max_altitude_baro,
  bool_or(alt_baro IS DISTINCT FROM 'ground') AS airborne
FROM n GROUP BY hex, flight_no
