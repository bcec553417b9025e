SELECT m.* REPLACE (
    coalesce(home.right_name, m.home_team) AS home_team,
    coalesce(away.right_name, m.away_team) AS away_team,
    coalesce(won.right_name, m.winner) AS winner,
    coalesce(ground.right_name, m.stadium) AS stadium)
FROM match_results m
LEFT JOIN name_fixes home ON home.kind = 'team' AND home.wrong_name = m.home_team
LEFT JOIN name_fixes away ON away.kind = 'team' AND away.wrong_name = m.away_team
LEFT JOIN name_fixes won ON won.kind = 'team' AND won.wrong_name = m.winner
LEFT JOIN name_fixes ground ON ground.kind = 'stadium' AND ground.wrong_name = m.stadium
