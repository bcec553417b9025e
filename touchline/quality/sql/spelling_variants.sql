WITH cells(domain, spelling) AS (
    SELECT 'player', value FROM player_name_cells
    UNION ALL SELECT 'team', team_name FROM teams
    UNION ALL SELECT 'team', unnest([home_team, away_team]) FROM match_results
    UNION ALL SELECT 'team', team FROM match_stats
    UNION ALL SELECT 'team', unnest([scored_for, scored_ag]) FROM goals
    UNION ALL SELECT 'stadium', stadium_name FROM venues
    UNION ALL SELECT 'stadium', stadium FROM match_results
    UNION ALL SELECT 'goal_type', goal_type FROM goals),
spellings AS (
    SELECT domain, name_key(spelling) AS name_key, spelling, count(*) AS n
    FROM cells
    GROUP BY domain, spelling)
SELECT *, count(*) OVER (PARTITION BY domain, name_key) AS variants
FROM spellings
WHERE name_key != ''
QUALIFY variants > 1
