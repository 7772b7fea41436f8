-- uses: legs_at_airports
SELECT 'O' AS feed, flight_id, leg_id, flight_kind AS message_kind, flight_transid, arr_dep,
    timezone('UTC', if(arr_dep = 'D', std, sta))::DATE AS flight_date,
    std, off_time, out_time, down_time, on_time, sta, sta AS eta, ata,
    leg_dep_apt AS origin_iata, origin_icao, leg_arr_apt AS destination_iata, destination_icao,
    if(arr_dep = 'D', leg_dep_apt, leg_arr_apt) AS airport_iata,
    if(arr_dep = 'D', origin_icao, destination_icao) AS airport_icao,
    if(arr_dep = 'A', leg_dep_apt, leg_arr_apt) AS last_next_iata,
    if(arr_dep = 'A', origin_icao, destination_icao) AS last_next_icao,
    if(leg_aircraft_ch = 'Y', leg_aircraft_act, leg_aircraft_schd) AS aircraft_iata,
    if(leg_aircraft_ch = 'Y', actual.aircraft_icao, planned.aircraft_icao) AS aircraft_icao,
    flight_sent_utc_datetime AS lastupdated, leg_service_type AS flight_type,
    service.servicetype_pax AS pax_flight, leg_dep_delay_stat AS origin_status,
    leg_arr_delay_stat AS destination_status, etd, atd
FROM legs_at_airports
JOIN (VALUES ('D'), ('A')) AS ends (arr_dep) ON arr_dep = 'D' OR leg_arr_apt != leg_dep_apt
JOIN type_codes AS service ON service.code_kind = 'service' AND service.type_code = leg_service_type
LEFT JOIN type_codes AS actual
    ON actual.code_kind = 'aircraft' AND actual.type_code = leg_aircraft_act
LEFT JOIN type_codes AS planned
    ON planned.code_kind = 'aircraft' AND planned.type_code = leg_aircraft_schd
WHERE dep_id IS NOT NULL AND arr_id IS NOT NULL AND if(arr_dep = 'D', leg_dep_apt, leg_arr_apt)
    IN (SELECT airport_iata FROM airports WHERE of_interest)
