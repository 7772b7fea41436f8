SELECT coalesce(max(file_date), DATE '2015-01-01') AS cutoff
FROM slot_rows
WHERE slot_id = (
    SELECT max(slot_id) FROM (FROM schedule_log UNION ALL FROM slot_staging) WHERE feed = 'A'
)
