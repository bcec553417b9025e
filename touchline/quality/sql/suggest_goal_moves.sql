WITH fixtures AS (
    SELECT *, name_key(home_team) AS home, name_key(away_team) AS away FROM repaired_matches),
scored AS (
    SELECT goal_no, match_no, name_key(scored_for) AS ours, name_key(scored_ag) AS theirs
    FROM repaired_goals),
filed AS (
    SELECT scored.*, competition_id, year, [ours, theirs] IN ([home, away], [away, home]) AS fits
    FROM scored JOIN fixtures USING (match_no)
    WHERE ours != '' AND theirs != ''),
lacking AS (
    SELECT * FROM fixtures m
    WHERE htg::BIGINT + atg > (SELECT count(*) FROM filed WHERE fits AND match_no = m.match_no))
SELECT goal_no, g.match_no AS filed_match_no, count(m.match_no) AS candidates,
       if(candidates = 1, min(m.match_no), NULL) AS suggested_match_no
FROM filed g
LEFT JOIN lacking m ON m.competition_id = g.competition_id AND m.year = g.year
                   AND [ours, theirs] IN ([home, away], [away, home])
WHERE NOT fits
GROUP BY goal_no, g.match_no
