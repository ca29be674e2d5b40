-- Pages of one aircraft's served track in time order.
WITH checked AS (
  SELECT *, CASE
    WHEN endpoint IS NULL OR endpoint NOT IN ('positions', 'statistics', 'co2', 'aircraft', 'aircraft_details') THEN 'unknown_endpoint'
    WHEN endpoint IN ('positions', 'statistics', 'co2') AND (icao IS NULL OR icao = '') THEN 'missing_icao'
    WHEN endpoint = 'co2' AND (day IS NULL OR NOT regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         OR TRY_CAST(split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0') || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) IS NULL) THEN 'bad_day'
    WHEN endpoint IN ('positions', 'aircraft', 'aircraft_details') AND (num_results IS NULL OR page IS NULL OR num_results < 0 OR page < 0) THEN 'bad_paging'
    END AS reason
  FROM lookup_requests),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
trk AS (SELECT *, row_number() OVER (PARTITION BY icao ORDER BY "timestamp" NULLS LAST, id) AS rank FROM served_positions)
SELECT v.request_id, t.rank, t.icao, t."timestamp", t.lat, t.lon
FROM valid v JOIN trk t ON t.icao = v.icao AND t.rank > v.page * v.num_results AND t.rank <= v.page * v.num_results + v.num_results
WHERE v.endpoint = 'positions'
