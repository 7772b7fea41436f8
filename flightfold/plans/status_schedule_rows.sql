-- The schedule rows of all status flights, before any mark.
-- uses: movements_of_interest, sellers_and_operators
(FROM schedule_log LIMIT 0)
UNION ALL BY NAME
SELECT *, origin_iata || destination_iata || strftime(flight_date, '%Y%m%d')
    || trim(airline_iata, ' ') || trim(flightnumber, ' ') || arr_dep AS voyageid
FROM movements_of_interest JOIN sellers_and_operators USING (flight_id)
