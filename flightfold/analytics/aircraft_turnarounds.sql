-- uses: leg_current_state
WITH flown AS (
    SELECT *, row_number() OVER (
        PARTITION BY aircraft_reg ORDER BY atd, flight_transid, dep_apt, arr_apt
    ) AS place
    FROM leg_current_state
    WHERE aircraft_reg IS NOT NULL AND atd IS NOT NULL
)
SELECT a.flight_transid AS in_transid, a.dep_apt AS from_apt, a.arr_apt AS airport, a.aircraft_reg,
    b.flight_transid AS out_transid, b.arr_apt AS to_apt,
    (epoch(b.atd) - epoch(a.ata)) / 60 AS ground_minutes,
    (epoch(b.std) - epoch(a.sta)) / 60 AS planned_minutes
FROM flown AS a JOIN flown AS b ON b.aircraft_reg = a.aircraft_reg AND b.place = a.place + 1
WHERE a.arr_apt = b.dep_apt AND a.divert_apt IS NULL AND a.ata <= b.atd
