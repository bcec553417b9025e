WITH summed AS (
    SELECT competition_id, year, team, sum(shots)::BIGINT AS computed
    FROM match_stats JOIN match_results USING (match_no)
    GROUP BY ALL)
SELECT DISTINCT competition_id, year, team, computed, shots AS official
FROM summed JOIN team_totals USING (competition_id, year, team)
WHERE computed != shots
