-- Each served aircraft with the rate of its type and whether it is usable.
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
  SELECT *, row_number() OVER (PARTITION BY aircraft_type ORDER BY load_day DESC) AS k FROM fuel_usable WHERE galph IS NOT NULL) WHERE k = 1)
SELECT a.icao, a.type, r.galph, coalesce(r.galph > 0, false) AS usable
FROM served_aircraft a LEFT JOIN rates r ON r.aircraft_type = nullif(a.type, '')
