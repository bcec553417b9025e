SELECT line_id, delivery_id, issued_at, line_no,
       try_cast(f[1] AS BIGINT) AS match_no, f[2] AS team, try_cast(f[3] AS INT) AS possession,
       try_cast(f[4] AS DECIMAL(5, 2)) AS xg, try_cast(f[5] AS INT) AS shots,
       try_cast(f[6] AS INT) AS on_target, try_cast(f[7] AS INT) AS bcm,
       try_cast(f[8] AS INT) AS yellow_c, try_cast(f[9] AS INT) AS red_c,
       try_cast(f[10] AS INT) AS fouls
FROM judged_lines
WHERE sound AND file_name = 'match_stats.csv'
