WITH bands(minute_bucket, bucket_order) AS (
    SELECT unnest(['1-15', '16-30', '31-45', '46-60', '61-75', '76-90', '90+']),
           unnest([1, 2, 3, 4, 5, 6, 7])),
counted AS (
    SELECT minute_bucket, bucket_order, count(goal_no) AS goals
    FROM bands LEFT JOIN fact_goals USING (minute_bucket)
    GROUP BY ALL)
SELECT *, goals / nullif(sum(goals) OVER (), 0) AS share,
       goals / nullif(avg(goals) OVER (), 0) - 1 AS lift
FROM counted
