WITH mentioned(link, player_key, team) AS (
    SELECT 'appearance', player_key, team_name FROM fact_player_match
    UNION ALL
    SELECT 'scorer', nullif(scorer_key, ''), if(is_own_goal, opponent, team) FROM fact_goals
    UNION ALL
    SELECT 'assist', assist_key, team FROM fact_goals WHERE assist_key IS NOT NULL),
counted AS (
    SELECT link, player_key, nullif(name_key(team), '') AS team_key, count(*) AS mentions
    FROM mentioned GROUP BY ALL),
compared AS (
    SELECT counted.*, count(player_id) AS candidates, min(player_id) AS holder,
           list(player_id) FILTER (name_key(team_name) = team_key) AS in_team
    FROM counted LEFT JOIN dim_players USING (player_key) GROUP BY ALL)
SELECT * EXCLUDE (holder, in_team),
       CASE WHEN player_key IS NULL THEN 'unnamed' WHEN candidates = 0 THEN 'unregistered'
            WHEN candidates = 1 THEN 'by_name' WHEN len(in_team) = 1 THEN 'by_team'
            ELSE 'ambiguous' END AS status,
       CASE status WHEN 'by_name' THEN holder WHEN 'by_team' THEN in_team[1] END AS player_id
FROM compared
