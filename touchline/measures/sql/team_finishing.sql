SELECT team, sum(goals_for)::BIGINT AS goals, sum(xg)::DECIMAL(18, 2) AS xg,
       sum(goals_for - xg)::DECIMAL(18, 2) AS delta, delta < 0 AS below_expected
FROM fact_team_match
WHERE team IS NOT NULL AND goals_for IS NOT NULL AND xg IS NOT NULL
GROUP BY team
