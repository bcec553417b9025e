SELECT competition_id, count(DISTINCT year) AS editions, count(match_no) AS matches,
       coalesce(sum(match_goals), 0)::BIGINT AS goals,
       (round(100 * sum(match_goals) / matches) / 100)::DECIMAL(18, 2) AS goals_per_match
FROM (SELECT DISTINCT competition_id FROM match_results)
LEFT JOIN scored_matches USING (competition_id)
GROUP BY competition_id
