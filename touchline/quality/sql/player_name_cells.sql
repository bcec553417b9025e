SELECT 'players' AS table_name, 'player_name' AS column_name, player_name AS value FROM players
UNION ALL SELECT 'attack_stats', 'player_name', player_name FROM attack_stats
UNION ALL SELECT 'defence_stats', 'player_name', player_name FROM defence_stats
UNION ALL SELECT 'goals', 'scored_by', scored_by FROM goals
UNION ALL SELECT 'goals', 'assist_by', assist_by FROM goals
