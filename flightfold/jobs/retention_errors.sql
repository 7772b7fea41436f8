-- uses: file_retention, retention_rule_check
SELECT line_no, outcome AS error, folder, file_name FROM file_retention
WHERE outcome IN ('bad_date', 'unknown_action')
UNION ALL
SELECT line_no, rule_state, NULL, NULL FROM retention_rule_check WHERE rule_state = 'malformed'
