-- The first 100 expected snapshot names of every day with landed files.
WITH d AS (SELECT DISTINCT CAST(regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE) AS day FROM snapshot_files)
SELECT day, CAST(i AS BIGINT) AS slot,
  printf('%02d%02d%02dZ.json.gz', (i * 5) // 3600, ((i * 5) % 3600) // 60, (i * 5) % 60) AS file_name,
  'https://adsb-archive.example.net/data/readsb-hist/' || strftime(day, '%Y/%m/%d') || '/' ||
    printf('%02d%02d%02dZ.json.gz', (i * 5) // 3600, ((i * 5) % 3600) // 60, (i * 5) % 60) AS url
FROM d, range(0, 100) r(i) WHERE day IS NOT NULL
