-- Served aircraft with registration and type of each observed address's first report.
WITH u AS (SELECT icao, r, t FROM (
  SELECT hex AS icao, r, t, row_number() OVER (PARTITION BY hex ORDER BY source_file, pos) AS rn
  FROM observations WHERE hex IS NOT NULL) WHERE rn = 1)
SELECT a.* FROM served_aircraft a WHERE a.icao NOT IN (SELECT icao FROM u)
UNION ALL
SELECT u.icao, u.r, u.t, a.owner, a.manufacturer, a.model FROM u LEFT JOIN served_aircraft a ON a.icao = u.icao
