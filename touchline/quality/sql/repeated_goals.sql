SELECT goal_no,
       min(goal_no) OVER (PARTITION BY match_no, scorer_key, half, minute) AS first_goal_no,
       match_no, scorer_key, half, minute
FROM fact_goals
WHERE match_no IS NOT NULL AND scorer_key != ''
QUALIFY goal_no > first_goal_no
