-- uses: slot_cutoff, status_mark, exportable_rows
WITH changed AS (
    SELECT DISTINCT voyageid FROM exportable_rows
    WHERE lastupdated > TIMESTAMPTZ '2024-03-28 00:00:00+00'
)
SELECT cutoff AS slot_cutoff,
    (SELECT count(*) FROM slot_rows
        WHERE file_type = 3 AND file_date > cutoff AND slot_date > file_date) AS slot_backlog,
    (SELECT count(*) FROM slot_staging) AS staged_rows,
    mark AS status_mark,
    (SELECT count(*) FROM status_flights WHERE flight_sent_utc_datetime > mark) AS status_backlog,
    (SELECT count(*) FROM changed) AS export_backlog,
    (SELECT coalesce(max(lastupdated), TIMESTAMPTZ '2024-03-28 00:00:00+00')
        FROM schedule_log SEMI JOIN changed USING (voyageid)) AS next_export_mark
FROM slot_cutoff POSITIONAL JOIN status_mark
