SELECT player_id, player_key, player_name, playing_role, team_name,
       count(*) OVER (PARTITION BY player_key) AS entities
FROM dim_players
QUALIFY entities > 1
