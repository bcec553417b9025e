WITH steps(group_name, next_round) AS (
    VALUES ('RO32', 'RO16'), ('RO16', 'QF'), ('QF', 'SF'), ('SF', 'Final')),
followed AS (
    SELECT s.match_no, is_home, s.competition_id, s.year, s.group_name, team,
           s.winner = team AS advanced, count(n.match_no) AS next_matches,
           min(n.match_no) FILTER (
               nullif(name_key(team), '') IN (name_key(n.home_team), name_key(n.away_team)))
               AS next_match_no
    FROM match_sides s
    JOIN steps USING (group_name)
    LEFT JOIN repaired_matches n
      ON n.competition_id = s.competition_id AND n.year = s.year AND n.group_name = next_round
    GROUP BY ALL)
SELECT * EXCLUDE (next_matches),
       CASE WHEN next_matches = 0 THEN 'pending'
            WHEN advanced IS NULL OR name_key(team) = '' THEN 'unknown'
            WHEN next_match_no IS NULL THEN if(advanced, 'vanished', 'out')
            ELSE if(advanced, 'through', 'unexpected') END AS status
FROM followed
