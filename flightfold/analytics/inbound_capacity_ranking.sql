WITH slots AS (
    FROM slot_rows
    WHERE slot_date IS NOT NULL
        AND list_count([airport, arrdep, operator_code, flightnumber, last_next_iata]) = 5
    QUALIFY row_number() OVER (
        PARTITION BY airport, arrdep, operator_code, flightnumber, last_next_iata, slot_date
        ORDER BY file_date DESC, slot_id DESC
    ) = 1
), origins AS (
    SELECT airport, date_trunc('week', slot_date)::DATE AS week_start, last_next_iata,
        count(*) AS flights, sum(seats)::BIGINT AS total_seats,
        sum(seats * loadfactor) FILTER (WHERE loadfactor BETWEEN 0 AND 1) AS expected_pax
    FROM slots
    WHERE arrdep = 'A' AND seats > 0
    GROUP BY ALL
)
SELECT airport, week_start, row_number() OVER (
        PARTITION BY airport, week_start ORDER BY total_seats DESC, last_next_iata
    )::INT AS place,
    last_next_iata, flights, total_seats, expected_pax
FROM origins
QUALIFY place <= 5
