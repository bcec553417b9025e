WITH profiles AS (
    SELECT DISTINCT competition_id, year, pos_order, position, team,
           coalesce(COLUMNS('^(matches|scored|conceded)$'), 0)
    FROM dim_podium LEFT JOIN edition_goal_totals USING (competition_id, year, team)
    WHERE team IS NOT NULL)
SELECT *, (SELECT 1 + count(*) FROM edition_goal_totals rival
           WHERE rival.competition_id = p.competition_id AND rival.year = p.year
             AND rival.scored > p.scored)::INT AS scored_rank
FROM profiles p
