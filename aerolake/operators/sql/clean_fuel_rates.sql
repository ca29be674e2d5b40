-- Usable entries per (load_day, type): the last member of a repeated key, with a numeric rate.
WITH e AS (
  SELECT d.load_day, e.key AS aircraft_type, e.value, e.type, e.rn
  FROM fuel_docs d, LATERAL (SELECT key, value, type, row_number() OVER () AS rn FROM json_each(d.doc)) e
  WHERE json_valid(d.doc) AND json_type(d.doc) = 'OBJECT'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_day, aircraft_type ORDER BY rn DESC) AS k FROM e) WHERE k = 1),
g AS (
  SELECT load_day, aircraft_type,
    CASE WHEN type <> 'OBJECT' THEN NULL
         WHEN json_type(value, '$.galph') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value ->> '$.galph' AS DOUBLE)
         WHEN json_type(value, '$.galph') = 'VARCHAR' AND regexp_full_match(value ->> '$.galph', '[+-]?[0-9]+(\.[0-9]+)?')
           THEN CAST(value ->> '$.galph' AS DOUBLE) END AS galph,
    CASE WHEN type = 'OBJECT' AND json_type(value, '$.name') = 'VARCHAR' THEN value ->> '$.name' END AS name,
    CASE WHEN type = 'OBJECT' AND json_type(value, '$.category') = 'VARCHAR' THEN value ->> '$.category' END AS category,
    CASE WHEN type = 'OBJECT' AND json_type(value, '$.source') = 'VARCHAR' THEN value ->> '$.source' END AS source
  FROM last)
SELECT * FROM g WHERE galph IS NOT NULL
