-- Hours and CO2 per CO2 request from the served positions of that UTC day.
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
fuel_entries AS (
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
k AS (
  SELECT request_id, icao, CAST(split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0') || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) AS day
  FROM valid WHERE endpoint = 'co2'),
n AS (
  SELECT k.request_id, count(p.id) AS n FROM k LEFT JOIN served_positions p ON p.icao = k.icao
    AND p."timestamp" >= epoch(k.day) AND p."timestamp" < epoch(k.day + 1)
  GROUP BY k.request_id),
h AS (SELECT k.*, CAST(printf('%.2f', n.n * 5 / 3600.0) AS DOUBLE) AS hours_flown FROM k JOIN n USING (request_id))
SELECT h.request_id, h.icao, h.day, h.hours_flown,
  CASE WHEN h.hours_flown > 0 AND a.type IS NOT NULL AND a.type <> '' AND r.galph > 0
    THEN CAST(printf('%.2f', h.hours_flown * r.galph * 3.04 * 3.15 / 907.185) AS DOUBLE) END AS co2
FROM h LEFT JOIN served_aircraft a ON a.icao = h.icao LEFT JOIN rates r ON r.aircraft_type = a.type
