SELECT * FROM slot_rows
ANTI JOIN (FROM schedule_log UNION ALL FROM slot_staging) USING (slot_id)
WHERE file_type = 3 AND slot_date > file_date
