-- Aircraft added, removed or changed between consecutive registry loads.
WITH reg_lines AS (SELECT load_day, line_no, trim(line, E' \t\n\r') AS j FROM registry_lines),
reg_objects AS (SELECT * FROM reg_lines WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'),
reg_clean AS (
  SELECT load_day, line_no, trim(j ->> '$.icao', '~') AS icao,
    coalesce(j ->> '$.reg', '') AS registration, coalesce(j ->> '$.icaotype', '') AS type,
    coalesce(j ->> '$.manufacturer', '') AS manufacturer, coalesce(j ->> '$.model', '') AS model,
    coalesce(j ->> '$.ownop', '') AS operator, coalesce(j ->> '$.owner', '') AS owner
  FROM reg_objects WHERE coalesce(trim(j ->> '$.icao', '~'), '') <> ''),
registry AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY load_day DESC, line_no DESC) AS rn FROM reg_clean) WHERE rn = 1),
state AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY load_day, icao ORDER BY line_no DESC) AS rn FROM reg_clean) WHERE rn = 1),
loads AS (SELECT load_day, lag(load_day) OVER (ORDER BY load_day) AS prev_day FROM (SELECT DISTINCT load_day FROM reg_clean))
SELECT l.load_day, coalesce(n.icao, o.icao) AS icao,
  CASE WHEN o.icao IS NULL THEN 'added' WHEN n.icao IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN n.icao IS NOT NULL AND o.icao IS NOT NULL THEN concat_ws(',',
      CASE WHEN n.manufacturer <> o.manufacturer THEN 'manufacturer' END,
      CASE WHEN n.model <> o.model THEN 'model' END,
      CASE WHEN n.operator <> o.operator THEN 'operator' END,
      CASE WHEN n.owner <> o.owner THEN 'owner' END,
      CASE WHEN n.registration <> o.registration THEN 'registration' END,
      CASE WHEN n.type <> o.type THEN 'type' END) ELSE '' END AS columns_changed
FROM loads l
JOIN (SELECT l3.load_day, s.icao FROM loads l3 JOIN state s ON s.load_day = l3.load_day
      UNION SELECT l4.load_day, s.icao FROM loads l4 JOIN state s ON s.load_day = l4.prev_day) k ON k.load_day = l.load_day
LEFT JOIN state n ON n.load_day = l.load_day AND n.icao = k.icao
LEFT JOIN state o ON o.load_day = l.prev_day AND o.icao = k.icao
WHERE l.prev_day IS NOT NULL
  AND (n.icao IS NULL OR o.icao IS NULL OR n.registration <> o.registration OR n.type <> o.type
       OR n.manufacturer <> o.manufacturer OR n.model <> o.model OR n.operator <> o.operator OR n.owner <> o.owner)
