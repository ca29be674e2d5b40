-- The first 100 landed files of each day by base name, then path.
SELECT day, rank, path FROM (
  SELECT CAST(regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE) AS day, path,
    row_number() OVER (PARTITION BY CAST(regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE) ORDER BY regexp_extract(path, '[^/]*$'), path) AS rank
  FROM snapshot_files) WHERE rank <= 100
