SELECT stage, count(*) AS matches, sum(match_goals)::BIGINT AS goals,
       sum(match_goals) / count(*) AS goals_per_match
FROM staged_matches
GROUP BY stage
