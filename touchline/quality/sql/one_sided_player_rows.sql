WITH attack AS (SELECT *, name_key(player_name) AS who FROM attack_stats),
     defence AS (SELECT *, name_key(player_name) AS who FROM defence_stats)
SELECT 'attack' AS side, nullif(who, '') AS player_key, player_name, team_name, match_no,
       (goals != 0 OR assists != 0 OR xg != 0 OR bcm != 0 OR dribbles != 0
        OR chances_created != 0) IS NOT TRUE AS all_zero
FROM attack ANTI JOIN defence USING (who, match_no)
UNION ALL
SELECT 'defence', nullif(who, ''), player_name, team_name, match_no,
       (tackles != 0 OR recoveries != 0 OR gk_saves != 0) IS NOT TRUE
FROM defence ANTI JOIN attack USING (who, match_no)
