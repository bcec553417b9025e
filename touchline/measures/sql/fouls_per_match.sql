SELECT team, count(*) AS matches, count(fouls) AS matches_with_fouls,
       coalesce(sum(fouls), 0)::BIGINT AS fouls, sum(fouls) / count(fouls) AS fouls_per_match
FROM fact_team_match
WHERE team IS NOT NULL
GROUP BY team
