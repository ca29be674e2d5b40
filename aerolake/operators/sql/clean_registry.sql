-- Cleaned registry rows: '~' stripped from the icao, absent values ''.
WITH l AS (SELECT load_day, line_no, trim(line, E' \t\n\r') AS j FROM registry_lines),
o AS (SELECT * FROM l WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT')
SELECT load_day, line_no, trim(j ->> '$.icao', '~') AS icao,
  coalesce(j ->> '$.reg', '') AS registration, coalesce(j ->> '$.icaotype', '') AS type,
  coalesce(j ->> '$.manufacturer', '') AS manufacturer, coalesce(j ->> '$.model', '') AS model,
  coalesce(j ->> '$.ownop', '') AS operator, coalesce(j ->> '$.owner', '') AS owner
FROM o WHERE coalesce(trim(j ->> '$.icao', '~'), '') <> ''
