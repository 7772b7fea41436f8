-- uses: leg_current_state
WITH updated AS (
    SELECT *, timezone('UTC', std)::DATE AS flight_date,
        count(delay_category) OVER (PARTITION BY dep_apt, flight_date, delay_category) AS votes
    FROM leg_current_state
    WHERE flight_kind = 'U' AND std IS NOT NULL
)
SELECT dep_apt, flight_date, count(*) AS legs,
    count(*) FILTER (WHERE dep_status = 'CX' OR arr_status = 'CX') AS cancelled,
    count(divert_apt) AS diverted,
    count(*) FILTER (WHERE epoch(atd) - epoch(std) > 3600) AS long_delays,
    count(*) FILTER (WHERE dep_gates > 1) AS gate_changes,
    first(delay_category ORDER BY votes DESC, delay_category) AS top_delay_category
FROM updated
GROUP BY ALL
