-- One row per member of each fuel document, in document order.
SELECT d.load_day, CAST(e.rn - 1 AS BIGINT) AS entry_pos, e.key AS aircraft_type, e.type = 'OBJECT' AS is_object,
  CASE WHEN e.type = 'OBJECT' THEN e.value ->> '$.galph' END AS galph_text
FROM fuel_docs d,
  LATERAL (SELECT key, value, type, row_number() OVER () AS rn FROM json_each(d.doc)) e
WHERE json_valid(d.doc) AND json_type(d.doc) = 'OBJECT'
