WITH carriers AS (FROM status_carriers JOIN status_flights ON flight_id = carrier_flight_id),
operators AS (FROM carriers WHERE carrier_codeshare_type = 0 OR carrier_codeshare_type IS NULL)
SELECT m.carrier_code AS marketing_code, o.carrier_code AS operating_code,
    count(DISTINCT m.flight_transid) AS flights,
    flights / (
        SELECT count(DISTINCT flight_transid) FROM operators WHERE carrier_code = o.carrier_code
    ) AS operator_share
FROM carriers AS m JOIN operators AS o USING (flight_id)
WHERE m.carrier_codeshare_type = 1
GROUP BY m.carrier_code, o.carrier_code
