SELECT competition_id, e.year, e.rate AS goals_per_match,
       (1 + count(*) FILTER (other.rate > e.rate))::INT AS rate_rank,
       e.year = max(other.year) AS is_current,
       arg_max(other.rate, other.year) AS current_rate,
       (e.rate - current_rate)::DECIMAL(18, 3) AS gap
FROM edition_rates e JOIN edition_rates other USING (competition_id)
GROUP BY competition_id, e.year, e.rate
