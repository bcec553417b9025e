WITH spellings(name) AS (
    SELECT value FROM player_name_cells
    UNION ALL SELECT potm FROM match_results
    UNION ALL SELECT player FROM player_totals)
SELECT name, name_key(name) AS name_key, nullif(name_key(name), '') AS nullable_key, count(*) AS n
FROM spellings
GROUP BY name
