WITH filed AS (
    SELECT fix_id, kind, if(kind = 'goal', goal_no::VARCHAR, wrong_name) AS subject,
           if(kind = 'goal', match_no::VARCHAR, right_name) AS target,
           kind IN ('goal', 'team', 'stadium') AND subject || target IS NOT NULL AS counts,
           counts AND fix_id = max(fix_id) OVER (PARTITION BY kind, subject, counts) AS in_force
    FROM fixes),
newest AS (
    SELECT line_id FROM feed_lines
    QUALIFY delivery_id = first(delivery_id) OVER (
        PARTITION BY competition_id, year, file_name ORDER BY issued_at DESC, delivery_id DESC)),
all_goals AS (
    SELECT true AS is_stored, goal_no, match_no FROM goals
    UNION ALL
    SELECT false, goal_no, match_no FROM load_delivered_goals JOIN newest USING (line_id)),
all_matches AS (
    SELECT true AS is_stored, [home_team, away_team, winner] AS names, stadium FROM match_results
    UNION ALL
    SELECT false, [home_team, away_team, winner], stadium
    FROM delivered_matches JOIN newest USING (line_id)),
cells(is_stored, kind, subject, value) AS (
    SELECT is_stored, 'goal', goal_no::VARCHAR, match_no::VARCHAR FROM all_goals
    UNION ALL SELECT is_stored, 'team', unnest(names), unnest(names) FROM all_matches
    UNION ALL SELECT is_stored, 'stadium', stadium, stadium FROM all_matches),
known(entry) AS (
    SELECT 'goal ' || match_no FROM match_results
    UNION SELECT 'team ' || team_name FROM teams
    UNION SELECT 'stadium ' || stadium_name FROM venues),
counted AS (
    SELECT filed.*, count(*) FILTER (is_stored) AS stored_cells,
           count(*) FILTER (NOT is_stored) AS delivered_cells
    FROM filed
    LEFT JOIN cells ON in_force AND cells.kind = filed.kind AND cells.subject = filed.subject
                   AND value IS DISTINCT FROM target
    GROUP BY ALL)
SELECT fix_id, kind, stored_cells, delivered_cells,
       CASE WHEN NOT counts THEN 'ignored'
            WHEN NOT in_force THEN 'overruled'
            WHEN kind || ' ' || target NOT IN (FROM known) THEN 'unknown_target'
            WHEN kind != 'goal' AND subject != target AND kind || ' ' || subject IN (FROM known)
                THEN 'merges_known'
            WHEN stored_cells + delivered_cells = 0 THEN 'unused'
            ELSE 'applies' END AS status
FROM counted
