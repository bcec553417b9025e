WITH compared AS (
    SELECT * EXCLUDE (matches),
           sum(scored) OVER edition / count(*) OVER edition AS avg_scored,
           sum(conceded) OVER edition / count(*) OVER edition AS avg_conceded
    FROM edition_goal_totals
    WINDOW edition AS (PARTITION BY competition_id, year))
SELECT *, if(scored > avg_scored, if(conceded > avg_conceded, 'open', 'dominant'),
             if(conceded > avg_conceded, 'leaky', 'quiet')) AS quadrant
FROM compared
