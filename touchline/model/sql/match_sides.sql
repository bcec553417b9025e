SELECT m.*, is_home,
       if(is_home, home_team, away_team) AS team,
       if(is_home, away_team, home_team) AS opponent,
       if(is_home, htg, atg) AS goals_for,
       if(is_home, atg, htg) AS goals_against
FROM repaired_matches m, unnest([true, false]) AS side(is_home)
