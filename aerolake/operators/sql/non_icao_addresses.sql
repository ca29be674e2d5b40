-- '~'-flagged addresses: reports, first/last non-zero snapshot time, and a plain twin.
SELECT o.hex, count(*) AS reports,
  min(CASE WHEN now <> 0 THEN now END) AS first_now, max(CASE WHEN now <> 0 THEN now END) AS last_now,
  EXISTS (SELECT 1 FROM observations p WHERE p.hex = substr(o.hex, 2)) AS icao_twin
FROM observations o WHERE o.hex LIKE '~%' GROUP BY o.hex
