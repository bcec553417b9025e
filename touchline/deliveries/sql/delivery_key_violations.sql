WITH keyed AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS key_value
    FROM judged_lines
    WHERE sound AND file_name != 'match_stats.csv')
SELECT delivery_id, file_name, if(key_value IS NULL, 'not_null', 'unique') AS rule, key_value,
       count(*) AS line_count, min(line_no) AS first_line
FROM keyed
GROUP BY delivery_id, file_name, key_value
HAVING key_value IS NULL OR line_count > 1
