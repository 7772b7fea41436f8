-- uses: exportable_rows
SELECT * FROM schedule_log
WHERE voyageid IN (
    SELECT voyageid FROM exportable_rows WHERE lastupdated > TIMESTAMPTZ '2024-03-28 00:00:00+00'
)
