-- Each distinct observation row once.
SELECT source_file, pos, now, hex, alt_baro, gs, lat, lon, "timestamp" FROM (SELECT DISTINCT * FROM observations)
