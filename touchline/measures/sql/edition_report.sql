WITH headlines AS (
    SELECT competition_id, year, host_country, quoted.goals_per_match AS rate
    FROM edition_benchmarks LEFT JOIN highest_scoring_since quoted USING (competition_id, year)),
lines(competition_id, year, section, label, subject, value, part, pool, place, match_no) AS (
    SELECT competition_id, year, 'headline', 'goals_per_match', host_country, rate, 1, '', 0, 0
    FROM headlines
    UNION ALL
    SELECT competition_id, year, 'podium', position, team, pos_order, 2, '', pos_order, match_no
    FROM dim_podium
    UNION ALL
    SELECT competition_id, now.year, 'history', past.year::VARCHAR, past.host_country,
           past.goals_per_match, 3, '', -past.year::BIGINT, 0
    FROM headlines now JOIN edition_benchmarks past USING (competition_id)
    WHERE past.year < now.year AND past.goals_per_match >= rate
    UNION ALL
    SELECT competition_id, year, 'groups', group_name, team, points, 4, group_name, place, 0
    FROM group_standings)
SELECT competition_id, year,
       (row_number() OVER (PARTITION BY competition_id, year
                           ORDER BY part, pool, place, match_no, subject))::INT AS line_no,
       section, label, subject, value::DECIMAL(18, 3) AS value
FROM lines
