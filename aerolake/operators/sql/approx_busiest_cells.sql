-- One-degree cells holding more than 0.5% of all positioned reports, with exact counts.
WITH p AS (SELECT CAST(floor(lat) AS BIGINT) AS cell_lat, CAST(floor(lon) AS BIGINT) AS cell_lon FROM observations
           WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT cell_lat, cell_lon, count(*) AS reports FROM p GROUP BY 1, 2
HAVING count(*) > (SELECT count(*) FROM p) * 0.005
