-- Hours flown and CO2 per aircraft and UTC day of the served positions.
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
h AS (
  SELECT icao, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
    CAST(printf('%.2f', count(*) * 5 / 3600.0) AS DOUBLE) AS hours_flown
  FROM served_positions WHERE icao IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT h.icao, h.day, h.hours_flown,
  CASE WHEN h.hours_flown > 0 AND a.type IS NOT NULL AND a.type <> '' AND r.galph > 0
    THEN CAST(printf('%.2f', h.hours_flown * r.galph * 3.04 * 3.15 / 907.185) AS DOUBLE) END AS co2
FROM h LEFT JOIN served_aircraft a ON a.icao = h.icao LEFT JOIN rates r ON r.aircraft_type = a.type
