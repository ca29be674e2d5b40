-- Silver rows: resolved timestamp, position id and UTC day.
WITH f AS (SELECT source_file, bool_or("timestamp" IS NOT NULL) AS has_ts FROM observations GROUP BY source_file),
r AS (
  SELECT o.*, coalesce(o."timestamp", CASE WHEN o.now <> 0 THEN o.now END, CASE WHEN NOT f.has_ts THEN o.seen END) AS ts
  FROM observations o JOIN f USING (source_file))
SELECT source_file, pos, hex AS icao, ts AS "timestamp", hex || '_' || CAST(ts AS VARCHAR) AS id,
  DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, r, t, alt_baro, gs, emergency, lat, lon
FROM r
