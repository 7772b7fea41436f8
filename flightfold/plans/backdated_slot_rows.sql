-- The schedule rows of all unscheduled slot lines, timed at the start of their files' days.
-- uses: slot_schedule_rows, unscheduled_slot_lines
SELECT built.* REPLACE (timezone('UTC', file_date::TIMESTAMP) AS lastupdated)
FROM slot_schedule_rows AS built JOIN unscheduled_slot_lines AS line ON line.slot_id = built.slot_id
