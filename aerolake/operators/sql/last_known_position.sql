-- Latest positioned report per address by (instant, source_file, pos).
WITH r AS (
  SELECT hex, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant, lat, lon, alt_baro, source_file, pos
  FROM observations WHERE hex IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT hex, instant, lat, lon, alt_baro, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY hex ORDER BY instant DESC, source_file DESC, pos DESC) AS rn
  FROM r WHERE instant IS NOT NULL) WHERE rn = 1
