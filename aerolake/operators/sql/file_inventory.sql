-- Landed files and bytes per day, by actual compression.
SELECT CAST(regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 1) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) || '-' || regexp_extract(path, '([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS DATE) AS day, starts_with(hex(content), '1F8B') AS gzipped, count(*) AS files,
  sum(octet_length(content)) AS bytes, count(*) FILTER (WHERE path LIKE '%.gz') AS named_gz
FROM snapshot_files GROUP BY 1, 2
