WITH cells AS (
    SELECT line_id, file_name, unnest(column_names) AS column_name, unnest(kinds) AS kind,
           unnest(f) AS value
    FROM split_lines
    WHERE splits)
SELECT *, CASE kind
              WHEN 'decimal' THEN regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                                  AND abs(try_cast(value AS DECIMAL(38, 2))) < 1000
              ELSE regexp_full_match(value, ' *[+-]?[0-9]+ *')
                   AND try_cast(value AS BIGINT) IS NOT NULL
                   AND (kind = 'id' OR try_cast(value AS INT) IS NOT NULL)
          END IS TRUE AS is_number
FROM cells
WHERE value IS NOT NULL
