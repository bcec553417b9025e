SELECT competition_id, year, match_no, place.position,
       if(place.won, winner, if(winner = home_team, away_team, home_team)) AS team,
       place.pos_order
FROM repaired_matches
JOIN (VALUES ('Final', true, 'Champion', 1), ('Final', false, 'Runner-up', 2),
             ('3rd Place', true, 'Third', 3), ('3rd Place', false, 'Fourth', 4)
     ) AS place(group_name, won, position, pos_order) USING (group_name)
