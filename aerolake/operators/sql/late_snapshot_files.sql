-- Files that landed more than an hour after, or before, their snapshot slot.
WITH s AS (
  SELECT path, landed_at,
    make_timestamptz(CAST((epoch(CAST(regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE)) + CAST(substr(regexp_extract(path, '[^/]*$'), 1, 2) AS BIGINT) * 3600
      + CAST(substr(regexp_extract(path, '[^/]*$'), 3, 2) AS BIGINT) * 60 + CAST(substr(regexp_extract(path, '[^/]*$'), 5, 2) AS BIGINT)) * 1000000 AS BIGINT)) AS snapshot_time
  FROM snapshot_files)
SELECT path, snapshot_time, landed_at, CAST(floor((epoch_us(landed_at) - epoch_us(snapshot_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM s WHERE floor((epoch_us(landed_at) - epoch_us(snapshot_time)) / 1000000) > 3600 OR epoch_us(landed_at) < epoch_us(snapshot_time)
