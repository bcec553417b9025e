SELECT grouping(holder.team_name) = 0 AS by_team, grouping(playing_role) = 0 AS by_role,
       grouping(match_type) = 0 AS by_stage,
       holder.team_name, playing_role, match_type,
       count(DISTINCT player_key) AS players, count(*) AS fact_rows,
       sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
       sum(xg)::DECIMAL(18, 2) AS xg, sum(gk_saves)::BIGINT AS gk_saves
FROM fact_player_match
JOIN match_results USING (match_no)
JOIN key_holders holder USING (player_key)
GROUP BY CUBE (holder.team_name, playing_role, match_type)
HAVING count(*) > 0
