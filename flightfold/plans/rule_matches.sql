-- uses: retention_rule_check
SELECT * FROM stored_files
JOIN retention_rule_check ON rule_state = 'active' AND source_folder = folder
WHERE regexp_matches(file_name, '^(?:' || pattern || ')')
