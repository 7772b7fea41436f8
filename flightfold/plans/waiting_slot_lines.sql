-- uses: slot_cutoff, unscheduled_slot_lines
SELECT * FROM unscheduled_slot_lines WHERE file_date > (SELECT cutoff FROM slot_cutoff)
