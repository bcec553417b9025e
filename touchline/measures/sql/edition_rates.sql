SELECT competition_id, year, count(*) AS matches, sum(match_goals)::BIGINT AS goals,
       (round(1000 * goals / matches) / 1000)::DECIMAL(18, 3) AS rate
FROM scored_matches
GROUP BY competition_id, year
