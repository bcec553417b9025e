SELECT DISTINCT ON (match_no, team)
       * EXCLUDE (line_id, delivery_id, issued_at, line_no), delivery_id
FROM delivered_stats
WHERE match_no IS NOT NULL AND team IS NOT NULL
ORDER BY issued_at DESC, delivery_id DESC, line_no DESC, line_id DESC
