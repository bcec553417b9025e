WITH credits(match_no, player_key, listed_goals, sheet_goals, listed_assists, sheet_assists) AS (
    SELECT match_no, scorer_key, 1, 0, 0, 0 FROM fact_goals WHERE is_own_goal IS NOT TRUE
    UNION ALL SELECT match_no, assist_key, 0, 0, 1, 0 FROM fact_goals
    UNION ALL SELECT match_no, player_key, 0, goals, 0, assists FROM fact_player_match),
summed AS (
    SELECT match_no, player_key, sum(COLUMNS('^(listed|sheet)_'))::BIGINT
    FROM credits
    WHERE match_no IS NOT NULL AND player_key != ''
    GROUP BY match_no, player_key)
SELECT * FROM summed WHERE listed_goals != sheet_goals OR listed_assists != sheet_assists
