-- uses: named_files
SELECT remote.file_name, file_status AS old_status,
    CASE
        WHEN file_status != 'N' THEN 'skip'
        WHEN held.size_bytes = remote.size_bytes AND held.size_bytes > 0 THEN 'have'
        ELSE 'fetch'
    END AS action,
    CASE WHEN action = 'skip' THEN file_status WHEN remote.size_bytes > 0 THEN 'R' ELSE 'N' END
        AS new_status,
    action = 'fetch' AND new_status = 'R' AS write_marker
FROM named_files AS remote
LEFT JOIN (FROM named_files WHERE folder = 'inbox/slot') AS held USING (file_name)
LEFT JOIN (SELECT DISTINCT * FROM file_ledger WHERE ledger = 'slot_download') USING (file_name)
WHERE remote.folder = 'remote/slot' AND remote.name_kind = 'slot'
