WITH mentions(kind, who) AS (
    SELECT 'appearance', player_key FROM fact_player_match
    UNION ALL SELECT 'scorer', name_key(scored_by) FROM goals
    UNION ALL SELECT 'assist', nullif(name_key(assist_by), '') FROM goals
    UNION ALL SELECT 'potm', nullif(name_key(potm), '') FROM match_results)
SELECT link, count(kind) AS row_count, count(kind) - count(who) AS null_keys,
       count(who) FILTER (player_id IS NULL) AS orphans,
       count(DISTINCT who) FILTER (player_id IS NULL) AS orphan_keys
FROM unnest(['appearance', 'scorer', 'assist', 'potm']) AS links(link)
LEFT JOIN mentions ON kind = link
LEFT JOIN key_holders ON player_key = who
GROUP BY link
