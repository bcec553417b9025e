SELECT 'dim_players' AS table_name, count(*) AS row_count FROM dim_players
UNION ALL SELECT 'dim_matches', count(*) FROM dim_matches
UNION ALL SELECT 'dim_podium', count(*) FROM dim_podium
UNION ALL SELECT 'fact_team_match', count(*) FROM fact_team_match
UNION ALL SELECT 'fact_player_match', count(*) FROM fact_player_match
UNION ALL SELECT 'fact_goals', count(*) FROM fact_goals
UNION ALL SELECT 'venues', count(*) FROM venues
UNION ALL SELECT 'edition_benchmarks', count(*) FROM edition_benchmarks
