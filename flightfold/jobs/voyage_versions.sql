-- uses: states_after_each_update
WITH starts AS (
    SELECT *, (std, sta, aircraft_iata, flight_type, operating_flightnumber) AS plan
    FROM states_after_each_update
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY voyageid ORDER BY lastupdated)
)
SELECT voyageid, row_number() OVER w AS version_no, lastupdated AS valid_from,
    lead(lastupdated) OVER w AS valid_to, std, sta, aircraft_iata, flight_type,
    operating_flightnumber
FROM starts
WINDOW w AS (PARTITION BY voyageid ORDER BY lastupdated)
