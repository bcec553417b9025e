WITH entries AS (
    SELECT competition_id, year, player_key, player_name,
           unnest(['contributions', 'above_expected', 'group_stage', 'knockouts', 'saves'])
               AS visual,
           unnest([goals::BIGINT + assists, goals - xg,
                   if(match_type = 'Group Stage', goals::BIGINT + assists, 0),
                   if(match_type = 'Knockouts', goals::BIGINT + assists, 0), gk_saves]) AS amount
    FROM fact_player_match
    JOIN match_results USING (match_no)
    JOIN key_holders USING (player_key))
SELECT competition_id, year, visual,
       (row_number() OVER (PARTITION BY competition_id, year, visual
                           ORDER BY sum(amount) DESC, player_key))::INT AS place,
       player_key, player_name, sum(amount)::DECIMAL(18, 2) AS value
FROM entries
WHERE visual != 'saves'
   OR player_key IN (SELECT player_key FROM dim_players WHERE playing_role = 'Goalkeeper')
GROUP BY competition_id, year, visual, player_key, player_name
HAVING value > 0
QUALIFY place <= 10
