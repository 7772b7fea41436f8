-- uses: ranked_log
SELECT DISTINCT voyageid, lastupdated, arg_max(
    COLUMNS(* EXCLUDE (voyageid, lastupdated, place)),
    (place, COLUMNS(* EXCLUDE (voyageid, lastupdated, place)))
) OVER (PARTITION BY voyageid ORDER BY lastupdated)
FROM (
    SELECT voyageid, lastupdated, place, std, sta, etd, atd, ata, aircraft_iata, origin_status,
        destination_status, flight_type, operating_flightnumber
    FROM ranked_log
)
