-- Served positions of each requested (icao, day) by the half-open UTC midnight range.
WITH k AS (
  SELECT DISTINCT icao, TRY_CAST(split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0') || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) AS day
  FROM lookup_requests
  WHERE endpoint = 'co2' AND icao IS NOT NULL AND icao <> '' AND regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'))
SELECT k.icao, k.day, p.id, p."timestamp", p.lat, p.lon
FROM k JOIN served_positions p ON p.icao = k.icao AND p."timestamp" >= epoch(k.day) AND p."timestamp" < epoch(k.day + 1)
WHERE k.day IS NOT NULL
