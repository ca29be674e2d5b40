-- Declared emergency per report: present and not exactly 'none'.
SELECT source_file, pos, hex, emergency, coalesce(emergency <> 'none', false) AS flag FROM observations
