-- Distinct addresses per UTC day of the snapshot time (exact).
SELECT DATE '1970-01-01' + CAST(floor(now / 86400) AS INTEGER) AS day, count(DISTINCT hex) AS aircraft
FROM observations WHERE hex IS NOT NULL AND now IS NOT NULL AND now <> 0 GROUP BY 1
