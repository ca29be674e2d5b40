-- Weekly roll-up: the daily definitions applied to each ISO week's reports directly.
WITH r AS (
  SELECT *, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL),
d AS (
  SELECT hex AS icao, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day,
    CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END AS alt,
    CASE WHEN NOT isnan(gs) THEN gs END AS gs, coalesce(emergency <> 'none', false) AS em
  FROM r WHERE instant IS NOT NULL)
SELECT icao, CAST(date_trunc('week', day) AS DATE) AS week, max(alt) AS max_altitude_baro,
  max(gs) AS max_ground_speed, bool_or(em) AS had_emergency, count(DISTINCT day) AS days
FROM d GROUP BY 1, 2
