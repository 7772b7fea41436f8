SELECT DISTINCT ledger, file_name, file_status FROM file_ledger
WHERE ledger IN ('slot_download', 'status_download')
