SELECT * FROM match_sides WHERE team IS NOT NULL AND htg IS NOT NULL AND atg IS NOT NULL
