WITH newest AS (
    SELECT DISTINCT ON (competition_id, year) competition_id, year, delivery_id
    FROM feed_lines
    WHERE file_name = 'matches.csv'
    ORDER BY issued_at DESC, delivery_id DESC),
sent AS (
    SELECT DISTINCT ON (competition_id, year, match_no) *
    FROM delivered_matches SEMI JOIN newest USING (competition_id, year, delivery_id)
    WHERE match_no IS NOT NULL
    ORDER BY line_no DESC),
versions AS (
    SELECT competition_id, year, match_no, line_id IS NOT NULL AS is_new,
           [match_type, group_name, home_team, htg::VARCHAR, atg::VARCHAR, away_team, winner, potm,
            stadium, city, referee, result_in] AS cells
    FROM (FROM sent UNION ALL BY NAME
          FROM match_results SEMI JOIN newest USING (competition_id, year))),
compared AS (
    SELECT competition_id, year, match_no,
           first(cells) FILTER (NOT is_new) AS stored, first(cells) FILTER (is_new) AS delivered
    FROM versions
    GROUP BY competition_id, year, match_no),
cells AS (
    SELECT competition_id, year, match_no,
           unnest(['match_type', 'group_name', 'home_team', 'htg', 'atg', 'away_team', 'winner',
                   'potm', 'stadium', 'city', 'referee', 'result_in']) AS column_name,
           'revised' AS change_type, unnest(stored) AS old_value, unnest(delivered) AS new_value
    FROM compared
    WHERE stored IS NOT NULL AND delivered IS NOT NULL)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT competition_id, year, match_no, '*', if(stored IS NULL, 'added', 'withdrawn'), NULL, NULL
FROM compared
WHERE stored IS NULL OR delivered IS NULL
