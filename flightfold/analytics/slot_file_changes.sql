WITH listings AS (SELECT DISTINCT airport, file_date FROM slot_rows WHERE file_type = 3),
slots AS (
    FROM slot_rows
    WHERE file_type = 3 AND slot_date IS NOT NULL
        AND list_count([airport, arrdep, operator_code, flightnumber, last_next_iata]) = 5
    QUALIFY slot_id = max(slot_id) OVER (
        PARTITION BY file_date, airport, arrdep, operator_code, flightnumber, last_next_iata,
            slot_date
    )
), compared AS (
    SELECT file_date, airport, arrdep, operator_code, flightnumber, last_next_iata, slot_date,
        CASE
            WHEN older.slot_id IS NULL THEN 'added'
            WHEN newer.slot_id IS NULL THEN 'removed'
            WHEN older.slot_time IS DISTINCT FROM newer.slot_time
                OR older.aircraft_iata IS DISTINCT FROM newer.aircraft_iata THEN 'changed'
        END AS change_kind,
        older.slot_time AS old_time, newer.slot_time AS new_time,
        older.aircraft_iata AS old_aircraft, newer.aircraft_iata AS new_aircraft
    FROM slots AS newer
    FULL JOIN (SELECT * REPLACE (file_date + 1 AS file_date) FROM slots) AS older
        USING (file_date, airport, arrdep, operator_code, flightnumber, last_next_iata, slot_date)
)
SELECT * FROM compared
SEMI JOIN listings USING (airport, file_date)
SEMI JOIN (SELECT airport, file_date + 1 AS file_date FROM listings) USING (airport, file_date)
WHERE change_kind IS NOT NULL AND slot_date IN (file_date, file_date + 1)
