SELECT kind, wrong_name, right_name
FROM fixes
WHERE kind IN ('team', 'stadium') AND wrong_name IS NOT NULL AND right_name IS NOT NULL
QUALIFY fix_id = max(fix_id) OVER (PARTITION BY kind, wrong_name)
