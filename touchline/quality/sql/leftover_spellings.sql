WITH cells(kind, table_name, column_name, value) AS (
    SELECT 'team', 'match_results', unnest(['home_team', 'away_team', 'winner']),
           unnest([home_team, away_team, winner]) FROM repaired_matches
    UNION ALL SELECT 'team', 'goals', unnest(['scored_for', 'scored_ag']),
                     unnest([scored_for, scored_ag]) FROM repaired_goals
    UNION ALL SELECT 'team', 'match_stats', 'team', team FROM match_stats
    UNION ALL SELECT 'team', 'players', 'team_name', team_name FROM players
    UNION ALL SELECT 'team', 'attack_stats', 'team_name', team_name FROM attack_stats
    UNION ALL SELECT 'team', 'defence_stats', 'team_name', team_name FROM defence_stats
    UNION ALL SELECT 'stadium', 'match_results', 'stadium', stadium FROM repaired_matches
    UNION ALL SELECT 'goal_type', 'goals', 'goal_type', goal_type FROM repaired_goals),
forbidden(kind, value) AS (
    SELECT kind, wrong_name FROM name_fixes
    UNION ALL SELECT 'goal_type', unnest(['Own goal', 'Free kick']))
SELECT table_name, column_name, value, count(*) AS n
FROM cells JOIN forbidden USING (kind, value)
GROUP BY ALL
