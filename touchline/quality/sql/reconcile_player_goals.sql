WITH summed AS (
    SELECT competition_id, year, player_key, sum(goals)::BIGINT AS computed
    FROM fact_player_match JOIN match_results USING (match_no)
    GROUP BY ALL),
claims AS (SELECT *, name_key(player) AS player_key FROM player_totals)
SELECT DISTINCT competition_id, year, player, computed, goals AS official
FROM summed JOIN claims USING (competition_id, year, player_key)
WHERE computed != goals
