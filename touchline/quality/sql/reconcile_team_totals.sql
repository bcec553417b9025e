WITH summed AS (
    SELECT competition_id, year, team,
           [count(DISTINCT match_no), sum(goals_for)::BIGINT, round(avg(possession))::BIGINT,
            sum(xg)::DECIMAL(18, 2), sum(shots)::BIGINT, sum(on_target)::BIGINT, sum(bcm)::BIGINT,
            sum(yellow_c)::BIGINT, sum(red_c)::BIGINT, sum(fouls)::BIGINT]::DECIMAL(18, 2)[] AS ours
    FROM team_matches WHERE team IS NOT NULL
    GROUP BY competition_id, year, team),
claims AS (
    SELECT competition_id, year, team, count(*) AS n,
           first([matches, goals, avg_pos, xg, shots, on_target, bcm, yellow_c, red_c,
                  fouls]::DECIMAL(18, 2)[]) AS theirs
    FROM team_totals WHERE team IS NOT NULL
    GROUP BY competition_id, year, team),
compared AS (
    SELECT *, CASE WHEN ours IS NULL THEN 'no_facts' WHEN n IS NULL THEN 'no_control'
                   WHEN n > 1 THEN 'repeated_control' ELSE 'differs' END AS problem
    FROM summed FULL JOIN claims USING (competition_id, year, team)),
cells AS (
    SELECT competition_id, year, team,
           unnest(['matches', 'goals', 'avg_pos', 'xg', 'shots', 'on_target', 'bcm', 'yellow_c',
                   'red_c', 'fouls']) AS measure,
           problem, unnest(ours) AS computed, unnest(theirs) AS official
    FROM compared WHERE problem = 'differs')
SELECT * FROM cells WHERE computed IS DISTINCT FROM official
UNION ALL
SELECT competition_id, year, team, '*', problem, NULL, NULL FROM compared WHERE problem != 'differs'
