WITH used(kind, spelling) AS (
    SELECT 'team', unnest([home_team, away_team]) FROM repaired_matches
    UNION ALL SELECT 'stadium', stadium FROM repaired_matches),
known(kind, spelling) AS (
    SELECT 'team', team_name FROM teams UNION SELECT 'stadium', stadium_name FROM venues),
strangers AS (
    SELECT kind, spelling AS wrong_name, count(*) AS n
    FROM used ANTI JOIN known USING (kind, spelling)
    WHERE spelling IS NOT NULL
    GROUP BY ALL)
SELECT s.kind, wrong_name, n, count(spelling) AS candidates,
       if(candidates = 1, min(spelling), NULL) AS right_name
FROM strangers s
LEFT JOIN known k ON k.kind = s.kind AND name_key(spelling) = name_key(wrong_name)
GROUP BY s.kind, wrong_name, n
