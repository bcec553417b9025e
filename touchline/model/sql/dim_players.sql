SELECT player_id, player_name, name_key(player_name) AS player_key,
       * EXCLUDE (player_id, player_name)
FROM players
