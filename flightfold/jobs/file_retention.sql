-- uses: rule_sightings
SELECT line_no, folder, file_name, item_date, outcome, CASE outcome
    WHEN 'MOVE_FILE' THEN target_folder || '/' || file_name
    WHEN 'ARCHIVE_FILE' THEN target_folder || strftime(item_date, '/%Y%m%d/') || file_name
END AS target_path
FROM rule_sightings
WHERE outcome IS NOT NULL
