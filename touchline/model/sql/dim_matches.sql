SELECT match_no, match_type, group_name,
       if(match_type = 'Group Stage', 'Group ', '') || group_name AS round_label,
       coalesce(MAP {'RO32': 2, 'RO16': 3, 'QF': 4, 'SF': 5}[group_name], 1) AS round_order,
       stadium, referee, result_in,
       result_in != 'FT' AS went_to_extra_time,
       try_cast(htg::BIGINT + atg AS INT) AS total_goals,
       potm AS player_of_the_match,
       competition_id, year
FROM repaired_matches
