-- Hours and CO2 per aircraft and UTC day of the history, typed by the registry.
WITH fuel_entries AS (
  SELECT d.load_day, e.key AS aircraft_type, e.value, e.type, e.rn
  FROM fuel_docs d, LATERAL (SELECT key, value, type, row_number() OVER () AS rn FROM json_each(d.doc)) e
  WHERE json_valid(d.doc) AND json_type(d.doc) = 'OBJECT'),
fuel_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_day, aircraft_type ORDER BY rn DESC) AS k FROM fuel_entries) WHERE k = 1),
fuel_usable AS (
  SELECT load_day, aircraft_type,
    CASE WHEN type <> 'OBJECT' THEN NULL
         WHEN json_type(value, '$.galph') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value ->> '$.galph' AS DOUBLE)
         WHEN json_type(value, '$.galph') = 'VARCHAR' AND regexp_full_match(value ->> '$.galph', '[+-]?[0-9]+(\.[0-9]+)?')
           THEN CAST(value ->> '$.galph' AS DOUBLE) END AS galph
  FROM fuel_last),
rates AS (SELECT aircraft_type, galph FROM (
  SELECT *, row_number() OVER (PARTITION BY aircraft_type ORDER BY load_day DESC) AS k FROM fuel_usable WHERE galph IS NOT NULL) WHERE k = 1),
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
hist AS (
  SELECT hex AS icao, coalesce("timestamp", CASE WHEN now <> 0 THEN now END) AS instant
  FROM observations WHERE hex IS NOT NULL),
hist_days AS (
  SELECT icao, DATE '1970-01-01' + CAST(floor(instant / 86400) AS INTEGER) AS day,
    CAST(printf('%.2f', count(DISTINCT instant) * 5 / 3600.0) AS DOUBLE) AS hours_flown
  FROM hist WHERE instant IS NOT NULL GROUP BY 1, 2),
report AS (
  SELECT h.icao, h.day, h.hours_flown,
    CASE WHEN h.hours_flown > 0 AND nullif(g.type, '') IS NOT NULL AND r.galph > 0
      THEN CAST(printf('%.2f', h.hours_flown * r.galph * 3.04 * 3.15 / 907.185) AS DOUBLE) END AS co2
  FROM hist_days h LEFT JOIN registry g ON g.icao = h.icao LEFT JOIN rates r ON r.aircraft_type = nullif(g.type, ''))
SELECT icao, day, hours_flown, co2 FROM report
