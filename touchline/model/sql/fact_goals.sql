SELECT goal_no, match_no, scored_for AS team, scored_ag AS opponent,
       name_key(scored_by) AS scorer_key, scored_by AS scorer_name,
       nullif(name_key(assist_by), '') AS assist_key, assist_by AS assist_name,
       minute, half, starts_with(half, 'ET') AS is_extra_time,
       goal_type, goal_type = 'Own Goal' AS is_own_goal,
       ['1-15', '16-30', '31-45', '46-60', '61-75', '76-90', '90+'][
           greatest(1, least(7, ceil(minute / 15)))::INT] AS minute_bucket
FROM repaired_goals
