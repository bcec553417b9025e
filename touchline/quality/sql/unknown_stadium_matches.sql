SELECT match_no, competition_id, year, stadium, city
FROM repaired_matches ANTI JOIN venues ON stadium = stadium_name
WHERE stadium IS NOT NULL
