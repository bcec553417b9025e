WITH unrepaired AS (
    SELECT competition_id, year, count(*) - count(possession) AS unmatched_before
    FROM (SELECT *, unnest([home_team, away_team]) AS team FROM match_results)
    LEFT JOIN match_stats USING (match_no, team)
    GROUP BY ALL)
SELECT competition_id, year, count(*) AS row_count, count(*) - count(possession) AS unmatched,
       unmatched_before
FROM team_matches
JOIN unrepaired USING (competition_id, year)
GROUP BY ALL
