-- uses: timed_slot_rows
SELECT slot_id,
    if(arrdep = 'D', airport, last_next_iata) AS origin_iata,
    if(arrdep = 'D', airport_icao, last_next_icao) AS origin_icao,
    if(arrdep = 'A', airport, last_next_iata) AS destination_iata,
    if(arrdep = 'A', airport_icao, last_next_icao) AS destination_icao,
    if(arrdep = 'D', moment, NULL) AS std, if(arrdep = 'A', moment, NULL) AS sta
FROM timed_slot_rows LEFT JOIN airports ON airport_iata = airport
