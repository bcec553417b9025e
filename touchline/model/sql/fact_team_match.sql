SELECT * EXCLUDE (competition_id, year) FROM team_matches
