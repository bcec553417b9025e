SELECT team, count(*) AS played,
       count(*) FILTER (goals_for > goals_against) AS wins,
       count(*) FILTER (goals_for = goals_against) AS draws,
       count(*) FILTER (goals_for < goals_against) AS losses,
       sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
       count(*) FILTER (htg = atg AND winner = team) AS shootout_wins
FROM played_sides
GROUP BY team
