SELECT delivery_id,
       count(*) FILTER (sound AND file_name = 'matches.csv') AS match_rows,
       count(*) FILTER (sound AND file_name = 'match_stats.csv') AS stat_rows,
       count(*) FILTER (sound AND file_name = 'goals.csv') AS goal_rows,
       count(*) FILTER (NOT sound) AS quarantined
FROM judged_lines
GROUP BY delivery_id
