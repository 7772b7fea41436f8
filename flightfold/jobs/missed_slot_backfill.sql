-- uses: backdated_slot_rows, waiting_slot_lines
SELECT * FROM backdated_slot_rows ANTI JOIN waiting_slot_lines USING (slot_id)
