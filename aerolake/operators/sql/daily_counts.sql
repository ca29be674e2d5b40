-- Timed reports per address and batch day (the date folder of source_file).
WITH f AS (SELECT source_file, bool_or("timestamp" IS NOT NULL) AS has_ts FROM observations GROUP BY source_file),
r AS (
  SELECT o.hex, o.source_file,
    coalesce(o."timestamp", CASE WHEN o.now <> 0 THEN o.now END, CASE WHEN NOT f.has_ts THEN o.seen END) AS ts
  FROM observations o JOIN f USING (source_file) WHERE o.hex IS NOT NULL)
SELECT hex AS icao,
  CAST(regexp_extract(source_file, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' ||
       regexp_extract(source_file, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' ||
       regexp_extract(source_file, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE) AS day,
  count(ts) AS count
FROM r GROUP BY 1, 2
