SELECT DISTINCT ledger, file_name, if(
    (ledger = 'slot_download' AND file_name = 'SLOTROLL3_20240407.CSV')
        OR (ledger = 'status_download' AND file_name = '2024_03_16_'),
    'D', file_status
) AS file_status
FROM file_ledger
WHERE (ledger = 'slot_download' AND file_name != 'SLOTROLL3_20240408.CSV')
    OR (ledger = 'status_download' AND NOT contains(file_name, '2024_03_15_'))
