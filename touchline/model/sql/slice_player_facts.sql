SELECT *
FROM fact_player_match
WHERE player_key IN (SELECT player_key FROM dim_players
                     WHERE team_name = 'Órvessa Wanderers' AND playing_role = 'Forward')
  AND match_no IN (SELECT match_no FROM match_results WHERE match_type = 'Knockouts')
