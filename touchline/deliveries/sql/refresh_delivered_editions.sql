WITH files AS (
    SELECT competition_id, year, delivery_id, max(issued_at) AS issued_at,
           file_name IN ('matches.csv', 'match_stats.csv', 'goals.csv')
           AND count(*) FILTER (NOT sound) = 0
           AND (file_name = 'match_stats.csv'
                OR count(DISTINCT try_cast(f[1] AS BIGINT)) = count(sound))
           AND coalesce(min(expected_rows) = count(sound) AND max(expected_rows) = count(sound),
                        true) AS fine
    FROM feed_lines LEFT JOIN (SELECT line_id, sound, f FROM judged_lines) USING (line_id)
    GROUP BY competition_id, year, delivery_id, file_name),
deliveries AS (
    SELECT competition_id, year, delivery_id, max(issued_at) AS issued_at,
           count(*) FILTER (fine) = 3 AS accepted
    FROM files
    GROUP BY competition_id, year, delivery_id),
editions AS (
    SELECT competition_id, year,
           first(delivery_id ORDER BY issued_at DESC, delivery_id DESC) FILTER (accepted) AS used,
           count(*) FILTER (NOT accepted) AS refused
    FROM (FROM deliveries UNION ALL BY NAME SELECT competition_id, year FROM match_results)
    GROUP BY competition_id, year),
offered AS (
    SELECT competition_id, year, delivery_id, 'matches.csv' AS file_name, match_no, group_name,
           winner FROM delivered_matches
    UNION ALL BY NAME
    SELECT competition_id, year, delivery_id, file_name FROM judged_lines
    WHERE file_name != 'matches.csv'
    UNION ALL BY NAME
    SELECT competition_id, year, 'matches.csv' AS file_name, match_no, group_name, winner
    FROM match_results
    UNION ALL BY NAME
    SELECT competition_id, year, 'match_stats.csv' AS file_name
    FROM match_stats JOIN match_results USING (match_no)
    UNION ALL BY NAME
    SELECT competition_id, year, 'goals.csv' AS file_name
    FROM goals JOIN match_results USING (match_no))
SELECT e.competition_id, e.year, used AS delivery_id, refused,
       count(*) FILTER (file_name = 'matches.csv') AS match_rows,
       count(*) FILTER (file_name = 'match_stats.csv') AS stat_rows,
       count(*) FILTER (file_name = 'goals.csv') AS goal_rows,
       first(coalesce(right_name, winner) ORDER BY match_no DESC) FILTER (group_name = 'Final')
           AS champion
FROM editions e
LEFT JOIN offered o ON o.competition_id = e.competition_id AND o.year = e.year
                   AND o.delivery_id IS NOT DISTINCT FROM used
LEFT JOIN name_fixes ON kind = 'team' AND wrong_name = winner
GROUP BY e.competition_id, e.year, used, refused
