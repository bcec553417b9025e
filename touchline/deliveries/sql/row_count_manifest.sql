WITH due AS (
    SELECT DISTINCT delivery_id,
           unnest(['matches.csv', 'match_stats.csv', 'goals.csv']) AS file_name
    FROM feed_lines)
SELECT delivery_id, file_name, count(*) FILTER (line_no != 1) AS actual,
       max(expected_rows)::BIGINT AS expected,
       CASE WHEN count(line_id) = 0 THEN 'missing' WHEN expected IS NULL THEN 'undeclared'
            ELSE ['short', 'ok', 'long'][2 + sign(actual - expected)] END AS status
FROM due LEFT JOIN feed_lines USING (delivery_id, file_name)
GROUP BY delivery_id, file_name
