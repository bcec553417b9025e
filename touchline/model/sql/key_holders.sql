SELECT * FROM dim_players QUALIFY player_id = min(player_id) OVER (PARTITION BY player_key)
