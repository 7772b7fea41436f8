-- uses: voyage_states
WITH described AS (
    SELECT voyageid, [
        origin_iata, destination_iata, flight_date::VARCHAR, arr_dep,
        coalesce(airline_iata, airline_icao), ltrim(trim(flightnumber, ' '), '0')
    ] AS flight
    FROM voyage_states
)
SELECT voyageid, min(voyageid) OVER (PARTITION BY flight) AS canonical_id,
    count(*) OVER (PARTITION BY flight) AS key_count
FROM described
WHERE list_count(flight) = 6
QUALIFY key_count > 1
