SELECT team, sum(goals_for)::BIGINT AS goals, sum(shots)::BIGINT AS shots,
       sum(goals_for) / nullif(sum(shots), 0) AS conversion
FROM fact_team_match
WHERE team IS NOT NULL AND goals_for IS NOT NULL AND shots IS NOT NULL
GROUP BY team
