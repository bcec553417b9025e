SELECT competition_id, year, team, count(*) AS matches,
       sum(goals_for)::BIGINT AS scored, sum(goals_against)::BIGINT AS conceded
FROM played_sides
GROUP BY ALL
