-- uses: inbox_admission
SELECT folder, file_name, size_bytes FROM stored_files JOIN inbox_admission USING (file_name)
WHERE folder = 'inbox/' || feed_name AND decision = 'ready'
