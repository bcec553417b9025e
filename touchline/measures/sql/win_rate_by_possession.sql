SELECT band, band_order,
       count(*) FILTER (goals_for > goals_against) AS wins,
       count(*) FILTER (goals_for = goals_against) AS draws,
       count(*) FILTER (goals_for < goals_against) AS losses,
       wins / nullif(wins + losses, 0) AS win_rate
FROM possession_bands
LEFT JOIN fact_team_match ON possession BETWEEN lowest AND highest
GROUP BY band, band_order
