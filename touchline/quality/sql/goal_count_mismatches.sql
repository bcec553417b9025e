WITH counted AS (
    SELECT match_no, match_goals AS declared,
           (SELECT count(*) FROM goals g WHERE g.match_no = m.match_no) AS counted_before,
           (SELECT count(*) FROM repaired_goals g WHERE g.match_no = m.match_no) AS counted_after
    FROM scored_matches m)
SELECT *, CASE declared WHEN counted_after THEN 'cured' WHEN counted_before THEN 'broken'
                        ELSE 'open' END AS status
FROM counted
WHERE declared != counted_before OR declared != counted_after
