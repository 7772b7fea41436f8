-- uses: slot_schedule_rows, status_schedule_rows
SELECT * FROM slot_schedule_rows
WHERE slot_id IN (SELECT slot_id FROM slot_rows WHERE file_type = 3 AND slot_date > file_date)
UNION ALL
SELECT * FROM status_schedule_rows
