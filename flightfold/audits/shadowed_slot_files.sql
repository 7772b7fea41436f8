-- uses: operated_slot_rows
WITH files AS (
    SELECT file_name, file_date, min(slot_id) AS first_id,
        count(*) FILTER (WHERE slot_date > file_date AND has_airline) AS usable_lines
    FROM operated_slot_rows
    WHERE file_type = 3
    GROUP BY ALL
), replayed AS (
    SELECT file_name, file_date, usable_lines, greatest(DATE '2015-01-01', (
        SELECT max(file_date) FROM files WHERE first_id < this.first_id AND usable_lines > 0
    )) AS cutoff
    FROM files AS this
)
SELECT *, CASE
    WHEN usable_lines = 0 THEN 'unusable' WHEN file_date > cutoff THEN 'staged' ELSE 'shadowed'
END AS outcome
FROM replayed
