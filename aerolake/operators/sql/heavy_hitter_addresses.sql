-- Addresses holding at least 1% of all reports that have an address.
WITH t AS (SELECT count(*) AS n FROM observations WHERE hex IS NOT NULL)
SELECT hex, count(*) AS reports, count(*) / max(t.n) AS share, count(DISTINCT source_file) AS files
FROM observations, t WHERE hex IS NOT NULL GROUP BY hex HAVING count(*) / max(t.n) >= 0.01
