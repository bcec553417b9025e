SELECT competition_id, year, host_country, goals_per_match,
       (row_number() OVER (PARTITION BY competition_id ORDER BY year DESC))::INT AS recency
FROM edition_benchmarks
WHERE goals_per_match >= 2.96
