SELECT *, htg::BIGINT + atg AS match_goals
FROM repaired_matches
WHERE htg IS NOT NULL AND atg IS NOT NULL
