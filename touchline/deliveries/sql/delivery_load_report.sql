SELECT delivery_id, file_name, count(sound) AS data_lines, count(*) FILTER (NOT sound) AS bad_lines,
       min(line_no) FILTER (NOT sound) AS first_bad_line,
       if(bad_lines = 0, 'loaded', 'refused') AS status,
       if(bad_lines = 0, data_lines, 0) AS loaded_rows
FROM feed_lines
LEFT JOIN (SELECT line_id, sound FROM judged_lines) USING (line_id)
WHERE file_name IN ('matches.csv', 'match_stats.csv', 'goals.csv')
GROUP BY delivery_id, file_name
