SELECT competition_id,
       CASE WHEN half = '1' AND minute <= 15 THEN '1-15'
            WHEN half = '1' AND minute <= 30 THEN '16-30'
            WHEN half = '1' AND minute > 30 THEN '31-45+'
            WHEN half = '2' AND minute <= 60 THEN '46-60'
            WHEN half = '2' AND minute <= 75 THEN '61-75'
            WHEN half = '2' AND minute > 75 THEN '76-90+'
            WHEN starts_with(half, 'ET') THEN 'ET'
            ELSE 'unknown' END AS band,
       count(*) AS goals,
       count(*) / sum(count(*)) OVER (PARTITION BY competition_id) AS share
FROM repaired_goals JOIN match_results USING (match_no)
GROUP BY competition_id, band
