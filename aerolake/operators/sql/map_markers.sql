-- Labelled markers for reports with both coordinates.
SELECT source_file, pos, lat, lon, coalesce(flight, 'N/A') AS callsign, coalesce(alt_baro, 'N/A') AS altitude,
  coalesce(CAST(gs AS VARCHAR), 'N/A') AS speed, coalesce(t, 'N/A') AS type
FROM observations WHERE lat IS NOT NULL AND lon IS NOT NULL
