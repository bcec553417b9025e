WITH checks(check_name, failures) AS (
    SELECT 'goal_types', count(*) FROM repaired_goals WHERE goal_type IN ('Own goal', 'Free kick')
    UNION ALL SELECT 'stadiums', count(*) FROM unknown_stadium_matches
    UNION ALL SELECT 'teams', count(*) FROM unknown_team_matches
    UNION ALL SELECT 'player_keys', count(*) - count(DISTINCT player_key) FROM dim_players
    UNION ALL SELECT 'orphan_players', fpm_bad_player FROM foreign_key_audit
    UNION ALL SELECT 'team_stats', count(*) - count(possession) FROM fact_team_match
    UNION ALL SELECT 'team_shots', count(*) FROM reconcile_team_shots
    UNION ALL SELECT 'player_goals', count(*) FROM reconcile_player_goals)
SELECT *, failures = 0 AS passed FROM checks
