-- Reports whose emergency squawk and emergency status disagree.
SELECT source_file, pos, hex, squawk, emergency FROM observations
WHERE (squawk IN ('7500', '7600', '7700') AND emergency IS DISTINCT FROM
         CASE squawk WHEN '7500' THEN 'unlawful' WHEN '7600' THEN 'nordo' WHEN '7700' THEN 'general' END)
   OR (emergency IN ('unlawful', 'nordo', 'general') AND squawk IS DISTINCT FROM
         CASE emergency WHEN 'unlawful' THEN '7500' WHEN 'nordo' THEN '7600' WHEN 'general' THEN '7700' END)
