SELECT player_key,
       count(DISTINCT match_no) FILTER (match_type = 'Group Stage') AS group_matches,
       sum(if(match_type = 'Group Stage', goals::BIGINT + assists, 0))::BIGINT
           AS group_contributions,
       count(DISTINCT match_no) FILTER (match_type = 'Knockouts') AS knockout_matches,
       sum(if(match_type = 'Knockouts', goals::BIGINT + assists, 0))::BIGINT
           AS knockout_contributions
FROM fact_player_match JOIN match_results USING (match_no)
WHERE player_key IS NOT NULL AND match_type IN ('Group Stage', 'Knockouts')
GROUP BY player_key
