WITH credited AS (
    SELECT *, CASE name_key(scored_for) WHEN '' THEN NULL
                   WHEN name_key(home_team) THEN 'home'
                   WHEN name_key(away_team) THEN 'away' END AS side
    FROM repaired_goals JOIN repaired_matches USING (match_no))
SELECT goal_no, match_no, (row_number() OVER so_far)::INT AS goal_order, side,
       count(*) FILTER (side = 'home') OVER so_far AS home_goals,
       count(*) FILTER (side = 'away') OVER so_far AS away_goals
FROM credited
WINDOW so_far AS (
    PARTITION BY match_no
    ORDER BY list_position(['1', '2', 'ET-1', 'ET-2'], half) NULLS LAST, minute NULLS LAST, goal_no)
