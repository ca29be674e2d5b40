-- Pages of the enriched list of observed aircraft, ordered by icao.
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
reg_lines AS (SELECT load_day, line_no, trim(line, E' \t\n\r') AS j FROM registry_lines),
reg_objects AS (SELECT * FROM reg_lines WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'),
reg_clean AS (
  SELECT load_day, line_no, trim(j ->> '$.icao', '~') AS icao,
    coalesce(j ->> '$.reg', '') AS registration, coalesce(j ->> '$.icaotype', '') AS type,
    coalesce(j ->> '$.manufacturer', '') AS manufacturer, coalesce(j ->> '$.model', '') AS model,
    coalesce(j ->> '$.ownop', '') AS operator, coalesce(j ->> '$.owner', '') AS owner
  FROM reg_objects WHERE coalesce(trim(j ->> '$.icao', '~'), '') <> ''),
registry AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY load_day DESC, line_no DESC) AS rn FROM reg_clean) WHERE rn = 1),
first AS (SELECT icao, registration, type FROM (
  SELECT hex AS icao, r AS registration, t AS type, row_number() OVER (PARTITION BY hex ORDER BY source_file, pos) AS rn
  FROM observations WHERE hex IS NOT NULL) WHERE rn = 1),
details AS (SELECT f.icao, coalesce(f.registration, nullif(g.registration, '')) AS registration,
  coalesce(f.type, nullif(g.type, '')) AS type, coalesce(nullif(g.operator, ''), nullif(g.owner, '')) AS owner,
  nullif(g.manufacturer, '') AS manufacturer, nullif(g.model, '') AS model
FROM first f LEFT JOIN registry g ON g.icao = f.icao),
lst AS (SELECT *, row_number() OVER (ORDER BY icao, registration NULLS LAST, type NULLS LAST, owner NULLS LAST, manufacturer NULLS LAST, model NULLS LAST) AS rank FROM details)
SELECT v.request_id, l.rank, l.icao, l.registration, l.type, l.owner, l.manufacturer, l.model
FROM valid v JOIN lst l ON l.rank > v.page * v.num_results AND l.rank <= v.page * v.num_results + v.num_results
WHERE v.endpoint = 'aircraft_details'
