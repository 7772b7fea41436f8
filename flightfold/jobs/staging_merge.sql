SELECT * FROM schedule_log
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2024-03-31 00:00:00+00' AS lastupdated) FROM slot_staging
