-- uses: inbox_admission
SELECT 'inbox/' || feed_name AS folder, file_name FROM inbox_admission
WHERE decision IN ('ready', 'already_loaded')
