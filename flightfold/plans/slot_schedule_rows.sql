-- The schedule rows of all slot lines, before any cut-off.
-- uses: timed_slot_rows
SELECT if(arrdep = 'D', airport, last_next_iata) || if(arrdep = 'A', airport, last_next_iata)
        || strftime(slot_date, '%Y%m%d') || trim(coalesce(airline_iata, airline_icao), ' ')
        || trim(flightnumber, ' ') || arrdep AS voyageid,
    'A' AS feed, slot_id, NULL::BIGINT AS flight_id, NULL::BIGINT AS carrier_id,
    NULL::BIGINT AS leg_id, NULL::VARCHAR AS message_kind, NULL::VARCHAR AS flight_transid,
    arrdep AS arr_dep, airline_iata, airline_icao, flightnumber, 0 AS codeshare,
    NULL::VARCHAR AS operating_flightnumber, slot_date AS flight_date,
    if(arrdep = 'D', moment, NULL) AS std, NULL::TIMESTAMPTZ AS off_time,
    NULL::TIMESTAMPTZ AS out_time, NULL::TIMESTAMPTZ AS down_time, NULL::TIMESTAMPTZ AS on_time,
    if(arrdep = 'A', moment, NULL) AS sta, NULL::TIMESTAMPTZ AS eta, NULL::TIMESTAMPTZ AS ata,
    if(arrdep = 'D', airport, last_next_iata) AS origin_iata,
    if(arrdep = 'D', own.airport_icao, last_next_icao) AS origin_icao,
    if(arrdep = 'A', airport, last_next_iata) AS destination_iata,
    if(arrdep = 'A', own.airport_icao, last_next_icao) AS destination_icao,
    airport AS airport_iata, own.airport_icao, last_next_iata, last_next_icao, orig_dest_iata,
    orig_dest_icao, aircraft_iata, line.aircraft_icao, NULL::INT AS seats, NULL::INT AS pax,
    TIMESTAMPTZ '2024-04-09 00:00:00+00' AS lastupdated, service_type AS flight_type,
    servicetype_pax AS pax_flight, NULL::VARCHAR AS origin_status,
    NULL::VARCHAR AS destination_status, NULL::TIMESTAMPTZ AS etd, NULL::TIMESTAMPTZ AS atd
FROM timed_slot_rows AS line
JOIN airlines
    ON airline_icao = operator_code OR (airline_iata = operator_code AND airline_active = 'Y')
LEFT JOIN airports AS own ON own.airport_iata = airport
LEFT JOIN type_codes ON code_kind = 'service' AND type_code = service_type
