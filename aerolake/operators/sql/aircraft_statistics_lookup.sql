-- Statistics per request; unknown aircraft get zeros.
WITH checked AS (
  SELECT *, CASE
    WHEN endpoint IS NULL OR endpoint NOT IN ('positions', 'statistics', 'co2', 'aircraft', 'aircraft_details') THEN 'unknown_endpoint'
    WHEN endpoint IN ('positions', 'statistics', 'co2') AND (icao IS NULL OR icao = '') THEN 'missing_icao'
    WHEN endpoint = 'co2' AND (day IS NULL OR NOT regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         OR TRY_CAST(split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0') || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) IS NULL) THEN 'bad_day'
    WHEN endpoint IN ('positions', 'aircraft', 'aircraft_details') AND (num_results IS NULL OR page IS NULL OR num_results < 0 OR page < 0) THEN 'bad_paging'
    END AS reason
  FROM lookup_requests),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
s AS (
  SELECT hex AS icao,
    max(CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END) AS alt,
    max(CASE WHEN NOT isnan(gs) THEN gs END) AS gs, bool_or(coalesce(emergency <> 'none', false)) AS em
  FROM observations WHERE hex IS NOT NULL GROUP BY hex)
SELECT v.request_id, v.icao,
  CASE WHEN s.icao IS NULL THEN 0.0 ELSE s.alt END AS max_altitude_baro,
  CASE WHEN s.icao IS NULL THEN 0.0 ELSE s.gs END AS max_ground_speed,
  CASE WHEN s.icao IS NULL THEN false ELSE s.em END AS had_emergency
FROM valid v LEFT JOIN s ON s.icao = v.icao WHERE v.endpoint = 'statistics'
