-- Served positions per address and UTC day, five seconds each, rounded by the binary value.
SELECT icao, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day, count(*) AS positions,
  CAST(printf('%.2f', count(*) * 5 / 3600.0) AS DOUBLE) AS hours_flown
FROM served_positions WHERE icao IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
