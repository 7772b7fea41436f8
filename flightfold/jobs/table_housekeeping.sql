WITH dated AS (
    SELECT 'slot_rows' AS table_name, slot_date AS day, true AS has_owner FROM slot_rows
    UNION ALL
    SELECT 'schedule_log', flight_date, true FROM schedule_log
    UNION ALL
    SELECT 'status_flights', flight_sent_datetime::DATE, true FROM status_flights
    UNION ALL
    SELECT 'status_carriers', flight_sent_datetime::DATE, flight_id IS NOT NULL
    FROM status_carriers LEFT JOIN status_flights ON flight_id = carrier_flight_id
    UNION ALL
    SELECT 'status_legs', flight_sent_datetime::DATE, flight_id IS NOT NULL
    FROM status_legs LEFT JOIN status_flights ON flight_id = leg_flight_id
), judged AS (
    SELECT *, has_owner AND (day IS NULL OR day >= DATE '2024-03-15') AS stays FROM dated
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (WHERE NOT stays) AS rows_deleted,
    count(*) FILTER (WHERE stays) AS rows_kept, min(day) FILTER (WHERE stays) AS oldest_kept
FROM unnest(['slot_rows', 'schedule_log', 'status_flights', 'status_carriers', 'status_legs'])
    AS cleaned (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
