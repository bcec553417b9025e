WITH facts AS (
    SELECT * FROM team_matches
    WHERE team IS NOT NULL AND goals_for IS NOT NULL AND goals_against IS NOT NULL),
per_team(competition_id, year, visual, label, value) AS (
    SELECT competition_id, year, unnest(['scored', 'conceded', 'finishing', 'fouls']), team,
           unnest([sum(goals_for)::DOUBLE, sum(goals_against)::DOUBLE, sum(goals_for - xg)::DOUBLE,
                   sum(fouls) / count(fouls)])
    FROM facts
    GROUP BY competition_id, year, team),
points AS (
    SELECT * FROM per_team
    UNION ALL
    SELECT competition_id, year, 'average', visual, avg(value)
    FROM per_team WHERE visual IN ('scored', 'conceded') GROUP BY ALL
    UNION ALL
    SELECT competition_id, year, 'possession', band, count(*) FILTER (outcome = 'Win') / count(*)
    FROM facts JOIN possession_bands ON possession BETWEEN lowest AND highest
    WHERE outcome != 'Draw' GROUP BY competition_id, year, band)
SELECT * FROM points WHERE value IS NOT NULL
