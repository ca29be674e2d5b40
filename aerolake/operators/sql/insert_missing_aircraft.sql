-- Served aircraft plus registry aircraft they lack.
WITH reg_lines AS (SELECT load_day, line_no, trim(line, E' \t\n\r') AS j FROM registry_lines),
reg_objects AS (SELECT * FROM reg_lines WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'),
reg_clean AS (
  SELECT load_day, line_no, trim(j ->> '$.icao', '~') AS icao,
    coalesce(j ->> '$.reg', '') AS registration, coalesce(j ->> '$.icaotype', '') AS type,
    coalesce(j ->> '$.manufacturer', '') AS manufacturer, coalesce(j ->> '$.model', '') AS model,
    coalesce(j ->> '$.ownop', '') AS operator, coalesce(j ->> '$.owner', '') AS owner
  FROM reg_objects WHERE coalesce(trim(j ->> '$.icao', '~'), '') <> ''),
registry AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY load_day DESC, line_no DESC) AS rn FROM reg_clean) WHERE rn = 1)
SELECT * FROM served_aircraft
UNION ALL
SELECT icao, nullif(registration, ''), nullif(type, ''), coalesce(nullif(operator, ''), nullif(owner, '')),
  nullif(manufacturer, ''), nullif(model, '')
FROM registry WHERE icao NOT IN (SELECT icao FROM served_aircraft)
