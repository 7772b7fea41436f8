-- uses: operated_slot_rows, slot_cutoff
SELECT file_name, CASE
        WHEN slot_id IN (SELECT slot_id FROM schedule_log) THEN 'logged'
        WHEN slot_id IN (SELECT slot_id FROM slot_staging) THEN 'staged'
        WHEN file_type != 3 THEN 'wrong_type'
        WHEN slot_date IS NULL OR slot_date <= file_date THEN 'not_future'
        WHEN NOT has_airline THEN 'unknown_airline'
        WHEN file_date > (SELECT cutoff FROM slot_cutoff) THEN 'pending'
        ELSE 'missed'
    END AS outcome,
    count(*) AS line_count
FROM operated_slot_rows
GROUP BY 1, 2
