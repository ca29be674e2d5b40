-- Haversine distance over consecutive positions per address and UTC day.
WITH r AS (
  SELECT DISTINCT hex, source_file, pos, lat, lon, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
p AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day FROM r WHERE instant IS NOT NULL),
l AS (
  SELECT hex, day, lat, lon,
    lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM p WINDOW w AS (PARTITION BY hex, day ORDER BY instant, source_file, pos))
SELECT hex, day, count(*) AS positions,
  coalesce(sum(2 * 6371.0 * asin(sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
    + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))), 0.0) AS distance_km
FROM l GROUP BY hex, day
