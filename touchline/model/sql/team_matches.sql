WITH results AS (
    SELECT *
    FROM match_sides
    JOIN (VALUES (1, 'Win', 3), (0, 'Draw', 1), (-1, 'Loss', 0)) AS worth(margin, outcome, points)
      ON margin = coalesce(sign(goals_for::BIGINT - goals_against), -1))
SELECT match_no, match_type, group_name, team, opponent, goals_for, goals_against,
       try_cast(goals_for::BIGINT - goals_against AS INT) AS goal_diff,
       outcome, points, winner = team AS advanced,
       is_home, stadium, city, referee, result_in,
       stats.* EXCLUDE (match_no, team),
       competition_id, year
FROM results
LEFT JOIN match_stats stats USING (match_no, team)
