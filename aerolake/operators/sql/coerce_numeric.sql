-- Barometric altitude as a number where the whole text is a decimal number.
SELECT source_file, pos, alt_baro,
  CASE WHEN regexp_full_match(alt_baro, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(alt_baro AS DOUBLE) END AS altitude,
  CASE WHEN NOT isnan(gs) THEN gs END AS gs
FROM observations
