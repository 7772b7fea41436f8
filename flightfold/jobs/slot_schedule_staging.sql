-- uses: slot_schedule_rows, waiting_slot_lines
SELECT * FROM slot_schedule_rows SEMI JOIN waiting_slot_lines USING (slot_id)
