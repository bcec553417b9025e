WITH summed AS (
    SELECT competition_id, year, player_key,
           [sum(goals)::BIGINT, sum(assists)::BIGINT, sum(xg)::DECIMAL(18, 2),
            sum(dribbles)::BIGINT, sum(chances_created)::BIGINT, sum(tackles)::BIGINT,
            sum(recoveries)::BIGINT, sum(gk_saves)::BIGINT]::DECIMAL(18, 2)[] AS ours
    FROM fact_player_match JOIN match_results USING (match_no)
    WHERE player_key IS NOT NULL
    GROUP BY competition_id, year, player_key),
claims AS (
    SELECT competition_id, year, name_key(player) AS player_key, count(*) AS n,
           first([goals, assists, xg, dribbles, chances_created, tackles, recoveries,
                  saves]::DECIMAL(18, 2)[]) AS theirs
    FROM player_totals WHERE player_key != ''
    GROUP BY competition_id, year, player_key),
compared AS (
    SELECT *, CASE WHEN ours IS NULL THEN 'no_facts' WHEN n IS NULL THEN 'no_control'
                   WHEN n > 1 THEN 'repeated_control' ELSE 'differs' END AS problem
    FROM summed FULL JOIN claims USING (competition_id, year, player_key)),
cells AS (
    SELECT competition_id, year, player_key,
           unnest(['goals', 'assists', 'xg', 'dribbles', 'chances_created', 'tackles',
                   'recoveries', 'saves']) AS measure,
           problem, unnest(ours) AS computed, unnest(theirs) AS official
    FROM compared WHERE problem = 'differs')
SELECT * FROM cells WHERE computed IS DISTINCT FROM official
UNION ALL
SELECT competition_id, year, player_key, '*', problem, NULL, NULL
FROM compared WHERE problem != 'differs'
