-- Registry lines that are one JSON object, with their members as decoded text.
WITH l AS (SELECT load_day, line_no, trim(line, E' \t\n\r') AS j FROM registry_lines)
SELECT load_day, line_no,
  j ->> '$.icao' AS icao, j ->> '$.reg' AS reg, j ->> '$.icaotype' AS icaotype, j ->> '$.manufacturer' AS manufacturer,
  j ->> '$.model' AS model, j ->> '$.ownop' AS ownop, j ->> '$.owner' AS owner
FROM l WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'
