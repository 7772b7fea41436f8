SELECT folder, file_name,
    floor((epoch(TIMESTAMP '2024-04-09') - epoch(modified_at)) / 86400)::INT AS age_days, size_bytes
FROM stored_files
WHERE NOT is_folder AND starts_with(folder || '/', 'archive/status/') AND age_days > 90
