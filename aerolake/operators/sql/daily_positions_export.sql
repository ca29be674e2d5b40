-- Served positions with a known address and time, with their UTC day.
SELECT id, icao, "timestamp", lat, lon, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day
FROM served_positions WHERE icao IS NOT NULL AND "timestamp" IS NOT NULL
