WITH cells(table_name, column_name, value) AS (
    SELECT 'players', 'playing_role', playing_role FROM players
    UNION ALL SELECT 'match_results', unnest(['match_type', 'group_name', 'result_in']),
                     unnest([match_type, group_name, result_in]) FROM match_results
    UNION ALL SELECT 'goals', unnest(['half', 'goal_type']), unnest([half, goal_type]) FROM goals
    UNION ALL SELECT 'player_totals', 'player_position', player_position FROM player_totals)
SELECT table_name, column_name, value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
       regexp_full_match(coalesce(value, ''), ' *') AS is_missing
FROM cells
GROUP BY table_name, column_name, value
