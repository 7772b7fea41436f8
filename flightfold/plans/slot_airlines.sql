SELECT slot_id, operator_code, airline_iata, airline_icao
FROM slot_rows JOIN airlines
    ON airline_icao = operator_code OR (airline_iata = operator_code AND airline_active = 'Y')
