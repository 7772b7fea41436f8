-- uses: status_schedule_update, late_status_backfill
FROM status_schedule_update UNION ALL FROM late_status_backfill
