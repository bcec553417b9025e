SELECT count(*) AS matches,
       coalesce(sum(match_goals), 0)::BIGINT AS goals,
       (round(100 * sum(match_goals) / count(*)) / 100)::DECIMAL(18, 2) AS goals_per_match,
       count(*) FILTER (result_in != 'FT') AS extra_time_matches,
       count(*) FILTER (result_in = 'Pen') AS shootouts,
       (SELECT count(*) FROM match_results) - count(*) AS unscored_matches
FROM scored_matches
