-- uses: slot_schedule_rows, status_schedule_rows
WITH rebuilt AS (
    SELECT built.* REPLACE (coalesce(
        (SELECT max(lastupdated) FROM schedule_log WHERE feed = 'A' AND slot_id = built.slot_id),
        timezone('UTC', file_date::TIMESTAMP)
    ) AS lastupdated)
    FROM slot_schedule_rows AS built JOIN slot_rows AS line ON line.slot_id = built.slot_id
    WHERE file_type = 3 AND slot_date > file_date
    UNION ALL
    SELECT * FROM status_schedule_rows WHERE lastupdated IS NOT NULL
)
SELECT *, 'rebuilt' AS row_source FROM rebuilt
UNION ALL
SELECT *, 'kept'
FROM schedule_log
ANTI JOIN (FROM rebuilt WHERE feed = 'A') USING (feed, slot_id)
ANTI JOIN (FROM rebuilt WHERE feed = 'O') USING (feed, flight_id, leg_id, carrier_id)
