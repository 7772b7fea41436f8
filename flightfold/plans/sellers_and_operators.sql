SELECT seller.carrier_flight_id AS flight_id, seller.carrier_id, airline_iata, airline_icao,
    lpad(seller.carrier_flightnumber, 4, '0') AS flightnumber,
    seller.carrier_codeshare_type AS codeshare,
    rpad(flier.carrier_code, 3, ' ') || lpad(flier.carrier_flightnumber, 4, '0')
        AS operating_flightnumber
FROM status_carriers AS seller
JOIN airlines ON airline_iata = seller.carrier_code AND airline_active = 'Y'
LEFT JOIN status_carriers AS flier
    ON flier.carrier_flight_id
        = if(seller.carrier_codeshare_type = 1, seller.carrier_flight_id, NULL)
    AND coalesce(flier.carrier_codeshare_type, 0) = 0
WHERE seller.carrier_codeshare_type IS NOT NULL
