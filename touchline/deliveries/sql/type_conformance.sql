SELECT file_name, column_name, value, count(*) AS n
FROM delivered_fields
WHERE (kind != 'text' OR column_name = 'half') AND NOT is_number
GROUP BY ALL
