WITH expected AS (
    SELECT *, name_key(winner) AS filed, result_in IS NOT DISTINCT FROM 'Pen' AS shootout,
           CASE WHEN htg > atg THEN [home_team] WHEN htg < atg THEN [away_team]
                WHEN shootout THEN [home_team, away_team] ELSE ['Draw'] END AS names,
           [name_key(name) FOR name IN names] AS keys
    FROM scored_matches)
SELECT match_no, competition_id, year, home_team, htg, atg, away_team, winner, result_in,
       CASE WHEN filed = '' THEN 'no_winner'
            WHEN list_contains(names, winner)
                THEN if(htg != atg AND shootout, 'shootout_without_draw', NULL)
            WHEN list_contains(keys, filed) THEN 'winner_misspelt'
            WHEN htg = atg AND NOT shootout THEN 'winner_of_draw'
            WHEN htg = atg AND filed = 'DRAW' THEN 'shootout_without_winner'
            WHEN filed IN ('DRAW', name_key(home_team), name_key(away_team))
                THEN 'winner_against_score'
            WHEN list_contains(keys, '') THEN 'team_unnamed'
            ELSE 'winner_unknown' END AS problem
FROM expected
WHERE problem IS NOT NULL
