-- uses: leg_current_state
WITH RECURSIVE usable AS (
    FROM leg_current_state
    WHERE flight_kind = 'U' AND dep_status IS DISTINCT FROM 'CX'
        AND std >= TIMESTAMPTZ '2024-03-30 00:00:00+00' AND sta > std
), journeys AS (
    SELECT dep_apt AS origin, arr_apt AS destination, sta AS arrival FROM usable
    WHERE dep_apt IN (SELECT airport_iata FROM airports WHERE of_interest)
    UNION
    SELECT origin, arr_apt, sta
    FROM journeys JOIN usable ON dep_apt = destination AND epoch(std) >= epoch(arrival) + 45 * 60
)
SELECT origin, destination, min(arrival) AS earliest_arrival
FROM journeys
WHERE origin != destination
GROUP BY ALL
