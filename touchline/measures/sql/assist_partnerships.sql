WITH pairs AS (
    SELECT name_key(assist_by) AS assist_key, name_key(scored_by) AS scorer_key, count(*) AS n
    FROM goals
    WHERE assist_key != '' AND scorer_key != '' AND assist_key != scorer_key
      AND lower(goal_type) IS DISTINCT FROM 'own goal'
    GROUP BY ALL)
SELECT p.assist_key, p.scorer_key, p.n AS goals, coalesce(back.n, 0) AS reverse_goals,
       p.n / sum(p.n) OVER (PARTITION BY p.assist_key) AS share_of_assists
FROM pairs p
LEFT JOIN pairs back ON back.assist_key = p.scorer_key AND back.scorer_key = p.assist_key
QUALIFY p.n >= 2
