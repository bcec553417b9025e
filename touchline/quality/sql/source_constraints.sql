WITH keyed(table_name, key_column, id, name_column, label) AS (
    SELECT 'teams', 'team_id', team_id, 'team_name', team_name FROM teams
    UNION ALL SELECT 'venues', 'stadium_id', stadium_id, 'stadium_name', stadium_name FROM venues
    UNION ALL SELECT 'players', 'player_id', player_id, 'player_name', player_name FROM players
    UNION ALL SELECT 'match_results', 'match_no', match_no, NULL, NULL FROM match_results
    UNION ALL SELECT 'goals', 'goal_no', goal_no, NULL, NULL FROM goals),
declared(table_name, key_column, name_column) AS (
    VALUES ('teams', 'team_id', 'team_name'), ('venues', 'stadium_id', 'stadium_name'),
           ('players', 'player_id', 'player_name'), ('match_results', 'match_no', NULL),
           ('goals', 'goal_no', NULL)),
counted AS (
    SELECT declared.*, count(keyed.table_name) AS all_rows, count(id) AS ids,
           count(DISTINCT id) AS distinct_ids, count(label) AS labels
    FROM declared
    LEFT JOIN keyed ON keyed.table_name = declared.table_name
    GROUP BY ALL)
SELECT table_name, 'unique' AS rule, key_column AS column_name, ids - distinct_ids AS violations
FROM counted
UNION ALL SELECT table_name, 'not_null', key_column, all_rows - ids FROM counted
UNION ALL SELECT table_name, 'not_null', name_column, all_rows - labels FROM counted
WHERE name_column IS NOT NULL
