WITH totals AS (
    SELECT player_key, player_name, sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           sum(xg)::DECIMAL(18, 2) AS xg, sum(goals - xg)::DECIMAL(18, 2) AS delta
    FROM fact_player_match JOIN key_holders USING (player_key)
    GROUP BY player_key, player_name),
lists AS (
    SELECT 'best' AS direction, (row_number() OVER (ORDER BY -delta, player_key))::INT AS place, *
    FROM totals
    UNION ALL
    SELECT 'worst', (row_number() OVER (ORDER BY delta, player_key))::INT, * FROM totals)
SELECT * FROM lists WHERE place <= 25
