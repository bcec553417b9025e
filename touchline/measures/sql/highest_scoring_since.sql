WITH headline AS (
    SELECT *, (round(100 * goals / matches) / 100)::DECIMAL(18, 2) AS quoted FROM edition_rates)
SELECT e.competition_id, e.year, quoted AS goals_per_match,
       max(past.year) FILTER (past.rate >= quoted) AS since_year,
       arg_max(past.rate, past.year) FILTER (past.rate >= quoted) AS since_rate,
       (round(100 * sum(past.goals) / sum(past.matches)) / 100)::DECIMAL(18, 2) AS earlier_rate
FROM headline e
LEFT JOIN edition_rates past ON past.competition_id = e.competition_id AND past.year < e.year
GROUP BY e.competition_id, e.year, quoted
