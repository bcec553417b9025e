SELECT match_no, competition_id, year, group_name, is_home, team, opponent,
       htg AS goals_each, result_in
FROM match_sides
WHERE htg = atg AND winner = team
