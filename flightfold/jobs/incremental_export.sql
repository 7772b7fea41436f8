-- uses: staging_merge as schedule_log, export_rows, exportable_rows
SELECT * EXCLUDE (voyageid) FROM export_rows
WHERE voyageid IN (
    SELECT voyageid FROM exportable_rows WHERE lastupdated > TIMESTAMPTZ '2024-03-28 00:00:00+00'
)
