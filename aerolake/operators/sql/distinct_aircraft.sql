-- Distinct (address, registration, type) triples with report counts.
SELECT hex AS icao, r AS registration, t AS type, count(*) AS reports
FROM observations WHERE hex IS NOT NULL
GROUP BY hex, r, t
