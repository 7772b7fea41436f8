WITH typed AS (FROM status_carriers WHERE carrier_codeshare_type IS NOT NULL), judged AS (
    SELECT leg_id, leg_flight_id, CASE
        WHEN flight_id IS NULL THEN 'no_flight'
        WHEN flight_sent_utc_datetime IS NULL THEN 'no_send_time'
        WHEN flight_id NOT IN (SELECT carrier_flight_id FROM typed) THEN 'no_carrier'
        WHEN flight_id NOT IN (
            SELECT carrier_flight_id FROM typed
            JOIN airlines ON airline_iata = carrier_code AND airline_active = 'Y'
        ) THEN 'unknown_airline'
        WHEN NOT EXISTS (FROM airports WHERE airport_iata = leg_dep_apt) THEN 'unknown_origin'
        WHEN NOT EXISTS (FROM airports WHERE airport_iata = leg_arr_apt) THEN 'unknown_destination'
        WHEN NOT EXISTS (
            FROM type_codes WHERE code_kind = 'service' AND type_code = leg_service_type
        ) THEN 'unknown_service'
        WHEN NOT EXISTS (
            FROM airports WHERE of_interest AND airport_iata IN (leg_dep_apt, leg_arr_apt)
        ) THEN 'not_of_interest'
    END AS reason
    FROM status_legs LEFT JOIN status_flights ON flight_id = leg_flight_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
