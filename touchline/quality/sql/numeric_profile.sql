WITH profiled(table_name, column_names) AS (
    VALUES ('players', ['player_age']), ('match_results', ['htg', 'atg']), ('goals', ['minute']),
           ('match_stats',
            ['possession', 'xg', 'shots', 'on_target', 'bcm', 'yellow_c', 'red_c', 'fouls']),
           ('attack_stats', ['goals', 'assists', 'xg', 'bcm', 'dribbles', 'chances_created']),
           ('defence_stats', ['tackles', 'recoveries', 'gk_saves'])),
numbers(table_name, cells) AS (
    SELECT 'players', [player_age]::DECIMAL(18, 2)[] FROM players
    UNION ALL SELECT 'match_results', [htg, atg] FROM match_results
    UNION ALL SELECT 'goals', [minute] FROM goals
    UNION ALL SELECT 'match_stats', [possession, xg, shots, on_target, bcm, yellow_c, red_c, fouls]
              FROM match_stats
    UNION ALL SELECT 'attack_stats', [goals, assists, xg, bcm, dribbles, chances_created]
              FROM attack_stats
    UNION ALL SELECT 'defence_stats', [tackles, recoveries, gk_saves] FROM defence_stats)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(cells[i]) AS null_count,
       count(*) FILTER (cells[i] = 0) AS zero_count,
       count(DISTINCT cells[i]) AS distinct_values,
       min(cells[i]) AS min_value, max(cells[i]) AS max_value, avg(cells[i]) AS mean_value
FROM (SELECT table_name, unnest(column_names) AS column_name,
             generate_subscripts(column_names, 1) AS i FROM profiled)
LEFT JOIN numbers USING (table_name)
GROUP BY table_name, column_name
