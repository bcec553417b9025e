WITH children(child, child_column, parent, key) AS (
    SELECT 'fact_team_match', 'match_no', 'dim_matches', match_no::VARCHAR FROM fact_team_match
    UNION ALL SELECT 'fact_player_match', 'match_no', 'dim_matches', match_no FROM fact_player_match
    UNION ALL SELECT 'fact_goals', 'match_no', 'dim_matches', match_no FROM fact_goals
    UNION ALL
    SELECT 'fact_player_match', 'player_key', 'dim_players', player_key FROM fact_player_match
    UNION ALL SELECT 'fact_goals', 'scorer_key', 'dim_players', scorer_key FROM fact_goals
    UNION ALL SELECT 'fact_goals', 'assist_key', 'dim_players', assist_key FROM fact_goals
    UNION ALL SELECT 'dim_matches', 'stadium', 'venues', stadium FROM dim_matches),
parents(parent, key, holders) AS (
    SELECT 'dim_matches', match_no::VARCHAR, count(*) FROM dim_matches GROUP BY ALL
    UNION ALL SELECT 'dim_players', player_key, count(*) FROM dim_players GROUP BY ALL
    UNION ALL SELECT 'venues', stadium_name, count(*) FROM venues GROUP BY ALL),
links(child, child_column, parent) AS (
    VALUES ('fact_team_match', 'match_no', 'dim_matches'),
           ('fact_player_match', 'match_no', 'dim_matches'),
           ('fact_goals', 'match_no', 'dim_matches'),
           ('fact_player_match', 'player_key', 'dim_players'),
           ('fact_goals', 'scorer_key', 'dim_players'), ('fact_goals', 'assist_key', 'dim_players'),
           ('dim_matches', 'stadium', 'venues'))
SELECT links.*, count(children.child) AS child_rows,
       (SELECT coalesce(sum(holders), 0)::BIGINT FROM parents p WHERE p.parent = links.parent)
           AS parent_rows,
       child_rows AS exported_rows,
       coalesce(sum(holders), 0)::BIGINT AS joined_rows,
       count(*) FILTER (holders > 1) AS multiplied_rows,
       NOT EXISTS (FROM parents p
                   WHERE p.parent = links.parent AND p.key IS NOT NULL AND p.holders > 1)
           AS one_to_many
FROM links
LEFT JOIN children USING (child, child_column, parent)
LEFT JOIN parents USING (parent, key)
GROUP BY links.child, links.child_column, links.parent
