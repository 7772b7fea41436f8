WITH cells AS (
    UNPIVOT (
        SELECT voyageid, lastupdated, airline_icao, operating_flightnumber, aircraft_iata,
            flight_type, COLUMNS(['std', 'sta', 'etd', 'atd', 'ata'])::VARCHAR
        FROM schedule_log
        WHERE voyageid IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (voyageid, lastupdated)) INTO NAME field_name VALUE shown
)
SELECT voyageid, lastupdated, field_name, count(DISTINCT shown) AS value_count,
    lastupdated = max(lastupdated) OVER (PARTITION BY voyageid, field_name) AS decisive
FROM cells
GROUP BY voyageid, lastupdated, field_name
QUALIFY value_count > 1
