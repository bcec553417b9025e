SELECT *, if(match_type = 'Group Stage', 'Group Stage', group_name) AS stage
FROM scored_matches
WHERE stage IS NOT NULL AND coalesce(group_name, '') NOT IN ('Final', '3rd Place')
