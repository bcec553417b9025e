WITH entries(table_name, match_no, subject, team, figures) AS (
    SELECT 'match_stats', match_no, team, team,
           [possession, xg, shots, on_target, bcm, yellow_c, red_c, fouls] FROM match_stats
    UNION ALL
    SELECT 'attack_stats', match_no, name_key(player_name), team_name,
           [goals, assists, xg, bcm, dribbles, chances_created] FROM attack_stats
    UNION ALL
    SELECT 'defence_stats', match_no, name_key(player_name), team_name,
           [tackles, recoveries, gk_saves] FROM defence_stats)
SELECT table_name, match_no, subject, count(*) AS row_count,
       count(DISTINCT (team, figures)) > 1 AS conflicting
FROM entries
WHERE match_no IS NOT NULL AND subject IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
