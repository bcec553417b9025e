WITH kpis AS (
    SELECT competition_id, year, count(htg::BIGINT + atg) AS matches,
           coalesce(sum(htg::BIGINT + atg), 0) AS goals, goals / nullif(matches, 0) AS rate
    FROM match_results
    GROUP BY competition_id, year),
points(competition_id, year, visual, label, value) AS (
    SELECT competition_id, year, 'kpi', unnest(['matches', 'goals', 'goals_per_match']),
           unnest([matches, goals, rate]) FROM kpis
    UNION ALL
    SELECT competition_id, year, 'stage', stage, sum(match_goals) / count(*)
    FROM staged_matches GROUP BY ALL
    UNION ALL
    SELECT competition_id, e.year, 'history', past.year::VARCHAR, past.rate
    FROM kpis e JOIN kpis past USING (competition_id) WHERE past.year < e.year
    UNION ALL
    SELECT competition_id, year, 'conversion', team, sum(goals_for) / nullif(sum(shots), 0)
    FROM team_matches WHERE goals_for IS NOT NULL AND shots IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT competition_id, year, 'timing', minute_bucket, count(*)
    FROM fact_goals JOIN match_results USING (match_no) GROUP BY ALL
    UNION ALL
    SELECT competition_id, year, 'podium', team, min(pos_order) FROM dim_podium GROUP BY ALL)
SELECT * FROM points WHERE label IS NOT NULL AND value IS NOT NULL
