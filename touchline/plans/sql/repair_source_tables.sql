WITH cells(table_name, row_id, column_name, old_value, new_value) AS (
    SELECT 'goals', goal_no, unnest(['match_no', 'goal_type']),
           unnest([raw.match_no::VARCHAR, raw.goal_type]),
           unnest([fixed.match_no::VARCHAR, fixed.goal_type])
    FROM goals raw JOIN repaired_goals fixed USING (goal_no)
    UNION ALL
    SELECT 'match_results', match_no, unnest(['home_team', 'away_team', 'winner', 'stadium']),
           unnest([raw.home_team, raw.away_team, raw.winner, raw.stadium]),
           unnest([fixed.home_team, fixed.away_team, fixed.winner, fixed.stadium])
    FROM match_results raw JOIN repaired_matches fixed USING (match_no))
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
