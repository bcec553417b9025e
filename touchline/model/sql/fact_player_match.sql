WITH attack AS (SELECT *, name_key(player_name) AS who FROM attack_stats),
     defence AS (SELECT *, name_key(player_name) AS who FROM defence_stats)
SELECT nullif(who, '') AS player_key,
       coalesce(attack.team_name, defence.team_name) AS team_name,
       match_no,
       coalesce(COLUMNS('^(goals|assists)$'), 0),
       coalesce(xg, 0)::DECIMAL(5, 2) AS xg,
       coalesce(COLUMNS('^(dribbles|chances_created|tackles|recoveries|gk_saves)$'), 0)
FROM attack
FULL JOIN defence USING (who, match_no)
