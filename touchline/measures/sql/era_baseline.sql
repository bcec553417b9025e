SELECT competition_id, count(*) AS editions, sum(matches)::BIGINT AS matches,
       (round(100 * sum(goals) / sum(matches)) / 100)::DECIMAL(18, 2) AS goals_per_match,
       (round(sum(10000 * draw_pct * matches) / sum(10 * matches)) / 1000)::DECIMAL(4, 3)
           AS draw_pct
FROM edition_benchmarks
WHERE teams = 32 AND matches > 0
GROUP BY competition_id
