WITH totals AS (
    SELECT competition_id, player_key, player_name, holder.team_name,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists
    FROM fact_player_match
    JOIN match_results USING (match_no)
    JOIN key_holders holder USING (player_key)
    GROUP BY ALL)
SELECT *, goals + assists AS contributions,
       (rank() OVER (PARTITION BY competition_id ORDER BY contributions DESC))::INT AS player_rank
FROM totals
QUALIFY player_rank <= 10 AND contributions > 0
