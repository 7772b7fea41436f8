WITH flights AS (SELECT flight_id FROM status_flights), slots AS (SELECT slot_id FROM slot_rows),
checked AS (
    SELECT 'leg_without_flight' AS check_name, leg_flight_id AS id,
        leg_flight_id NOT IN (FROM flights) AS broken
    FROM status_legs
    UNION ALL
    SELECT 'carrier_without_flight', carrier_flight_id, carrier_flight_id NOT IN (FROM flights)
    FROM status_carriers
    UNION ALL
    SELECT 'flight_without_leg', flight_id, flight_id NOT IN (SELECT leg_flight_id FROM status_legs)
    FROM flights
    UNION ALL
    SELECT 'flight_without_carrier', flight_id,
        flight_id NOT IN (SELECT carrier_flight_id FROM status_carriers)
    FROM flights
    UNION ALL
    SELECT 'log_without_flight', flight_id, flight_id NOT IN (FROM flights) FROM schedule_log
    UNION ALL
    SELECT 'log_without_slot', slot_id, slot_id NOT IN (FROM slots) FROM schedule_log
    UNION ALL
    SELECT 'staged_without_slot', slot_id, slot_id NOT IN (FROM slots) FROM slot_staging
    UNION ALL
    SELECT 'staged_and_logged', slot_id, slot_id IN (SELECT slot_id FROM schedule_log)
    FROM slot_staging
)
SELECT check_name, count(id) AS checked_rows, count(id) FILTER (WHERE broken) AS broken_rows,
    count(DISTINCT id) FILTER (WHERE broken) AS broken_ids
FROM unnest([
    'leg_without_flight', 'carrier_without_flight', 'flight_without_leg', 'flight_without_carrier',
    'log_without_flight', 'log_without_slot', 'staged_without_slot', 'staged_and_logged'
]) AS checks (check_name)
LEFT JOIN checked USING (check_name)
GROUP BY check_name
