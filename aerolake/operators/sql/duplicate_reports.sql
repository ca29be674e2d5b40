-- Files holding rows repeated in every column.
WITH d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM observations) GROUP BY source_file),
a AS (SELECT source_file, count(*) AS rows FROM observations GROUP BY source_file)
SELECT source_file, rows, distinct_rows, rows - distinct_rows AS repeated
FROM a JOIN d USING (source_file) WHERE rows - distinct_rows > 0
