WITH layouts(file_name, column_names, kinds) AS (
    VALUES ('matches.csv',
            ['match_no', 'match_type', 'group_name', 'home_team', 'htg', 'atg', 'away_team',
             'winner', 'potm', 'stadium', 'city', 'referee', 'result_in'],
            ['id', 'text', 'text', 'text', 'int', 'int', 'text', 'text', 'text', 'text', 'text',
             'text', 'text']),
           ('match_stats.csv',
            ['match_no', 'team', 'possession', 'xg', 'shots', 'on_target', 'bcm', 'yellow_c',
             'red_c', 'fouls'],
            ['id', 'text', 'int', 'decimal', 'int', 'int', 'int', 'int', 'int', 'int']),
           ('goals.csv',
            ['goal_no', 'scored_for', 'scored_by', 'minute', 'half', 'assist_by', 'goal_type',
             'scored_ag', 'match_no'],
            ['id', 'text', 'text', 'int', 'text', 'text', 'text', 'text', 'id'])),
cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM feed_lines JOIN layouts USING (file_name)
    WHERE line_no != 1)
SELECT * EXCLUDE (pieces),
       len(pieces) = len(kinds) AND array_to_string(pieces, ',') = line AS splits,
       [nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN pieces] AS f
FROM cut
