WITH winners AS (
    SELECT DISTINCT ON (match_no) * EXCLUDE (line_id, issued_at, line_no)
    FROM delivered_matches
    WHERE match_no IS NOT NULL
    ORDER BY issued_at DESC, delivery_id DESC, line_no DESC, line_id DESC),
same AS (SELECT * EXCLUDE (delivery_id) FROM winners INTERSECT SELECT * FROM match_results)
SELECT * EXCLUDE (delivery_id),
       CASE WHEN match_no IN (SELECT match_no FROM same) THEN 'unchanged'
            WHEN match_no IN (SELECT match_no FROM match_results) THEN 'updated'
            ELSE 'inserted' END AS action,
       delivery_id
FROM winners
UNION ALL
SELECT *, 'unchanged', NULL FROM match_results ANTI JOIN winners USING (match_no)
