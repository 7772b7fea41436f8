SELECT *, EXISTS (
    SELECT 1 FROM airlines
    WHERE airline_icao = operator_code OR (airline_iata = operator_code AND airline_active = 'Y')
) AS has_airline
FROM slot_rows
