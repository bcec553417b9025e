SELECT competition_id, year, minute_bucket, count(*) AS goals,
       count(*) FILTER (is_own_goal) AS own_goals,
       count(*) FILTER (is_extra_time) AS extra_time_goals
FROM fact_goals LEFT JOIN match_results USING (match_no)
GROUP BY competition_id, year, minute_bucket
