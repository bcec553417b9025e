SELECT *, splits AND line_id NOT IN (
              SELECT line_id FROM delivered_fields WHERE kind != 'text' AND NOT is_number) AS sound
FROM split_lines
