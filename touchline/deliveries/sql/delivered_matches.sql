SELECT line_id, delivery_id, issued_at, line_no,
       try_cast(f[1] AS BIGINT) AS match_no, f[2] AS match_type, f[3] AS group_name,
       f[4] AS home_team, try_cast(f[5] AS INT) AS htg, try_cast(f[6] AS INT) AS atg,
       f[7] AS away_team, f[8] AS winner, f[9] AS potm, f[10] AS stadium, f[11] AS city,
       f[12] AS referee, f[13] AS result_in, competition_id, year
FROM judged_lines
WHERE sound AND file_name = 'matches.csv'
