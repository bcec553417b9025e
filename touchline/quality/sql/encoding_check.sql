WITH cells AS (
    SELECT * FROM player_name_cells
    UNION ALL SELECT 'teams', 'team_name', team_name FROM teams
    UNION ALL SELECT 'venues', 'stadium_name', stadium_name FROM venues),
garbled AS (
    SELECT table_name, column_name, value, count(*) AS n,
           [unicode(letter) FOR letter IN string_split(value, '')] AS codes
    FROM cells
    WHERE regexp_matches(value, '[\x{C2}-\x{C5}][\x{80}-\x{BF}]')
    GROUP BY table_name, column_name, value),
encoded AS (
    SELECT *, unhex(array_to_string([printf('%02x', code) FOR code IN codes], '')) AS bytes
    FROM garbled)
SELECT table_name, column_name, value,
       if(list_max(codes) <= 255, try(decode(bytes)), NULL) AS restored, n
FROM encoded
