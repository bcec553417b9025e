SELECT player_key, count(DISTINCT match_no) AS appearances,
       sum(COLUMNS(* EXCLUDE (player_key, team_name, match_no)))::DOUBLE / count(DISTINCT match_no)
           AS "\0_per_match"
FROM fact_player_match
WHERE player_key IS NOT NULL AND match_no IS NOT NULL
GROUP BY player_key
