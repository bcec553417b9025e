WITH grains(table_name, number, label) AS (
    SELECT 'teams', 0::BIGINT, team_name FROM teams
    UNION ALL SELECT 'venues', 0, stadium_name FROM venues
    UNION ALL SELECT 'players', 0, name_key(player_name) FROM players
    UNION ALL SELECT 'match_results', match_no, '' FROM match_results
    UNION ALL SELECT 'goals', goal_no, '' FROM goals
    UNION ALL SELECT 'match_stats', match_no, team FROM match_stats
    UNION ALL SELECT 'attack_stats', match_no, name_key(player_name) FROM attack_stats
    UNION ALL SELECT 'defence_stats', match_no, name_key(player_name) FROM defence_stats),
per_key AS (SELECT table_name, count(*) AS n FROM grains GROUP BY table_name, number, label)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS unique_keys,
       count(*) FILTER (n > 1) AS repeated_keys, row_count = unique_keys AS is_unique
FROM unnest(['teams', 'venues', 'players', 'match_results', 'goals', 'match_stats',
             'attack_stats', 'defence_stats']) AS checked(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
