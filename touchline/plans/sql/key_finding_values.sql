WITH selections(selection, stage, forwards_only) AS (
    VALUES ('all', NULL, false), ('knockouts', 'Knockouts', false), ('team_forwards', NULL, true)),
kept AS (
    SELECT {'competition_id': competition_id, 'year': year, 'selection': selection} AS scope, *
    FROM repaired_matches, selections WHERE stage IS NULL OR match_type = stage),
forwards AS (
    SELECT player_key FROM dim_players
    WHERE team_name = 'Órvessa Wanderers' AND playing_role = 'Forward'),
rates AS (
    SELECT scope, round(100 * sum(htg::BIGINT + atg) / count(htg::BIGINT + atg)) AS hundredths,
           round(1000 * sum(htg::BIGINT + atg) / count(htg::BIGINT + atg)) AS thousandths
    FROM kept GROUP BY scope),
candidates(scope, finding, subject, value) AS (
    SELECT scope, 'scoring_since',
           (SELECT max(past.scope.year)::VARCHAR FROM rates past
            WHERE past.scope.competition_id = now.scope.competition_id
              AND past.scope.selection = now.scope.selection AND past.scope.year < now.scope.year
              AND past.thousandths >= 10 * now.hundredths),
           hundredths / 100
    FROM rates now
    UNION ALL
    SELECT scope, 'possession', '>60', avg((goals_for > goals_against)::INT)
    FROM kept JOIN team_matches USING (match_no)
    WHERE possession > 60 AND goals_for != goals_against GROUP BY ALL
    UNION ALL
    SELECT scope, 'worst_finisher', player_key, sum(goals) - sum(xg)
    FROM kept JOIN fact_player_match USING (match_no)
    WHERE player_key IN (SELECT player_key FROM dim_players)
      AND (NOT forwards_only OR player_key IN (FROM forwards)) GROUP BY ALL
    UNION ALL
    SELECT scope, 'best_defence', team, sum(goals_against) / count(*)
    FROM kept JOIN played_sides USING (match_no) GROUP BY ALL
    UNION ALL
    SELECT scope, 'busiest_band', minute_bucket, count(*)
    FROM kept JOIN fact_goals USING (match_no) GROUP BY ALL
    UNION ALL
    SELECT scope, 'top_creator', assist_key, count(*)
    FROM kept JOIN fact_goals USING (match_no)
    WHERE assist_key IS NOT NULL AND (NOT forwards_only OR assist_key IN (FROM forwards))
    GROUP BY ALL)
SELECT scope.*, finding, subject, value
FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scope, finding
    ORDER BY if(finding IN ('worst_finisher', 'best_defence'), value, -value), subject) = 1
