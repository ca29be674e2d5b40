-- (hex, r, t) combinations of addresses reporting more than one registration or type.
WITH r AS (SELECT * FROM observations WHERE hex IS NOT NULL AND now IS NOT NULL AND now <> 0),
v AS (SELECT hex FROM r GROUP BY hex HAVING count(DISTINCT r) > 1 OR count(DISTINCT t) > 1)
SELECT hex, r, t, min(now) AS first_now, max(now) AS last_now, count(*) AS reports
FROM r WHERE hex IN (SELECT hex FROM v) GROUP BY hex, r, t
