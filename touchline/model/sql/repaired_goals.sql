WITH moves AS (
    SELECT goal_no, match_no
    FROM fixes
    WHERE kind = 'goal' AND goal_no IS NOT NULL AND match_no IS NOT NULL
    QUALIFY fix_id = max(fix_id) OVER (PARTITION BY goal_no))
SELECT g.* REPLACE (
    coalesce(moves.match_no, g.match_no) AS match_no,
    if(goal_type = '', '', array_to_string(
        [if(regexp_matches((' ' || goal_type)[i], '[\pL\pN]'),
            lower(goal_type[i]), upper(goal_type[i]))
         FOR i IN generate_series(1, length(goal_type))], '')) AS goal_type)
FROM goals g
LEFT JOIN moves ON moves.goal_no = g.goal_no
