-- Registration and type of each address's first report in (source_file, pos) order.
SELECT icao, registration, type FROM (
  SELECT hex AS icao, r AS registration, t AS type,
         row_number() OVER (PARTITION BY hex ORDER BY source_file, pos) AS rn
  FROM observations WHERE hex IS NOT NULL)
WHERE rn = 1
