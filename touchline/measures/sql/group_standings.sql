WITH records AS (
    SELECT competition_id, year, group_name, team, count(*) AS played,
           count(*) FILTER (goals_for > goals_against) AS wins,
           count(*) FILTER (goals_for = goals_against) AS draws,
           count(*) FILTER (goals_for < goals_against) AS losses,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
    FROM played_sides
    WHERE match_type = 'Group Stage' AND group_name IS NOT NULL
    GROUP BY competition_id, year, group_name, team)
SELECT *, goals_for - goals_against AS goal_diff, 3 * wins + draws AS points,
       (rank() OVER (PARTITION BY competition_id, year, group_name
                     ORDER BY points DESC, goal_diff DESC, goals_for DESC))::INT AS place
FROM records
