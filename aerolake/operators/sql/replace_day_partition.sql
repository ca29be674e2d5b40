-- Served positions with the day 2023-11-05 replaced by that day's observed positions.
WITH f AS (SELECT source_file, bool_or("timestamp" IS NOT NULL) AS has_ts FROM observations GROUP BY source_file),
r AS (
  SELECT o.*, coalesce(o."timestamp", CASE WHEN o.now <> 0 THEN o.now END, CASE WHEN NOT f.has_ts THEN o.seen END) AS ts
  FROM observations o JOIN f USING (source_file)),
u AS (
  SELECT hex || '_' || CAST(ts AS VARCHAR) AS id, hex AS icao, ts, lat, lon, source_file, pos,
    DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day
  FROM r WHERE hex IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, pos DESC) AS rn FROM u) WHERE rn = 1)
SELECT * FROM served_positions
WHERE "timestamp" IS NULL OR DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) <> DATE '2023-11-05'
UNION ALL
SELECT id, icao, ts, lat, lon, NULL, NULL FROM w WHERE day = DATE '2023-11-05'
