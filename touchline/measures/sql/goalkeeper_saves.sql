WITH keepers AS (
    SELECT * FROM dim_players
    WHERE playing_role = 'Goalkeeper'
    QUALIFY player_id = min(player_id) OVER (PARTITION BY player_key))
SELECT (row_number() OVER (ORDER BY sum(gk_saves) DESC, player_key))::INT AS place,
       player_key, player_name, keepers.team_name,
       count(DISTINCT match_no) AS matches, sum(gk_saves)::BIGINT AS saves
FROM fact_player_match JOIN keepers USING (player_key)
GROUP BY player_key, player_name, keepers.team_name
QUALIFY place <= 25
