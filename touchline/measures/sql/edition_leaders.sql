WITH placed AS (SELECT * FROM fact_goals JOIN match_results USING (match_no)),
candidates(competition_id, year, finding, subject, value) AS (
    SELECT competition_id, year, 'best_defence', team, conceded / matches FROM edition_goal_totals
    UNION ALL
    SELECT competition_id, year, 'busiest_band', minute_bucket, count(*) FROM placed GROUP BY ALL
    UNION ALL
    SELECT competition_id, year, 'top_creator', assist_key, count(*) FROM placed
    WHERE assist_key IS NOT NULL GROUP BY ALL),
best AS (
    SELECT * FROM candidates
    QUALIFY 1 = rank() OVER (PARTITION BY competition_id, year, finding
                             ORDER BY if(finding = 'best_defence', value, -value)))
SELECT competition_id, year, finding, min(subject) AS subject, value, count(*) AS tied
FROM best
GROUP BY ALL
