SELECT
    (SELECT count(match_no) FROM fact_team_match ANTI JOIN dim_matches USING (match_no))
        AS ftm_bad_match,
    (SELECT count(match_no) FROM fact_player_match ANTI JOIN dim_matches USING (match_no))
        AS fpm_bad_match,
    (SELECT count(player_key) FROM fact_player_match ANTI JOIN dim_players USING (player_key))
        AS fpm_bad_player,
    (SELECT count(stadium) FROM dim_matches ANTI JOIN venues ON stadium = stadium_name)
        AS dim_bad_venue,
    (SELECT count(match_no) FROM fact_goals ANTI JOIN dim_matches USING (match_no))
        AS goal_bad_match,
    (SELECT count(team) FROM fact_team_match ANTI JOIN teams ON team = team_name) AS ftm_bad_team,
    (SELECT count(team) FROM fact_goals ANTI JOIN teams ON team = team_name) AS goal_bad_team,
    (SELECT count(opponent) FROM fact_goals ANTI JOIN teams ON opponent = team_name)
        AS goal_bad_opponent
