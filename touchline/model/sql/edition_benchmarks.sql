WITH editions AS (
    SELECT competition_id, year,
           count(htg::BIGINT + atg) AS matches,
           coalesce(sum(htg::BIGINT + atg), 0)::BIGINT AS goals,
           count(htg::BIGINT + atg) FILTER (winner = 'Draw') AS draws,
           first(winner ORDER BY match_no DESC) FILTER (group_name = 'Final') AS champion,
           list(DISTINCT stadium) AS stadiums,
           list(DISTINCT home_team) || list(DISTINCT away_team) AS entrants
    FROM repaired_matches
    GROUP BY competition_id, year)
SELECT competition_id, year,
       (SELECT string_agg(DISTINCT country, ', ' ORDER BY country)
        FROM venues WHERE list_contains(stadiums, stadium_name)) AS host_country,
       champion,
       (SELECT count(DISTINCT team_name) FROM teams WHERE list_contains(entrants, team_name))
           AS teams,
       matches, goals,
       (round(1000 * goals / nullif(matches, 0)) / 1000)::DECIMAL(18, 3) AS goals_per_match,
       (round(10000 * draws / nullif(matches, 0)) / 10000)::DECIMAL(5, 4) AS draw_pct
FROM editions
