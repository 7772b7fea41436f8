WITH sized AS (
    SELECT *, (SELECT count(*) FROM status_legs WHERE leg_flight_id = flight_id) AS legs,
        (SELECT count(*) FROM status_carriers WHERE carrier_flight_id = flight_id) AS carriers
    FROM status_flights
    WHERE flight_sent_utc_datetime IS NOT NULL
)
SELECT flight_id, first_value(flight_id) OVER (
        PARTITION BY flight_transid, flight_sent_utc_datetime ORDER BY legs DESC, flight_id
    ) AS kept_flight_id,
    legs AS legs_removed, carriers AS carriers_removed
FROM sized
QUALIFY flight_id != kept_flight_id
