SELECT line_id, delivery_id, try_cast(f[1] AS BIGINT) AS goal_no, f[2] AS scored_for,
       f[3] AS scored_by, try_cast(f[4] AS INT) AS minute, f[5] AS half, f[6] AS assist_by,
       f[7] AS goal_type, f[8] AS scored_ag, try_cast(f[9] AS BIGINT) AS match_no
FROM judged_lines
WHERE sound AND file_name = 'goals.csv'
