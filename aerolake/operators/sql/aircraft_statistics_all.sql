-- Per address: top numeric altitude, top ground speed, any declared emergency.
SELECT hex AS icao,
  max(CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END) AS max_altitude_baro,
  max(CASE WHEN NOT isnan(gs) THEN gs END) AS max_ground_speed,
  bool_or(coalesce(emergency <> 'none', false)) AS had_emergency
FROM observations WHERE hex IS NOT NULL GROUP BY hex
