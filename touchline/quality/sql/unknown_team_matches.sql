WITH flagged AS (
    SELECT match_no, home_team, away_team,
           home_team IS NOT NULL AND NOT EXISTS (FROM teams WHERE team_name = home_team)
               AS home_unknown,
           away_team IS NOT NULL AND NOT EXISTS (FROM teams WHERE team_name = away_team)
               AS away_unknown
    FROM repaired_matches)
SELECT * FROM flagged WHERE home_unknown OR away_unknown
