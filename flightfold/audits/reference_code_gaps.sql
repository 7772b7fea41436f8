WITH used AS (
    SELECT feed, kind, code, count(*) AS uses
    FROM (
        SELECT 'A' AS feed, unnest(['airline', 'airport', 'service']) AS kind,
            unnest([operator_code, airport, service_type]) AS code
        FROM slot_rows
        UNION ALL
        SELECT 'O', 'airline', carrier_code FROM status_carriers
        UNION ALL
        SELECT 'O', unnest(['airport', 'airport', 'service', 'aircraft', 'aircraft']),
            unnest([leg_dep_apt, leg_arr_apt, leg_service_type, leg_aircraft_schd,
                leg_aircraft_act])
        FROM status_legs
    )
    WHERE code IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT feed, kind AS code_kind, code, uses, CASE kind
        WHEN 'airport' THEN (SELECT count(*) FROM airports WHERE airport_iata = code)
        WHEN 'airline' THEN (
            SELECT count(*) FROM airlines
            WHERE (airline_iata = code AND airline_active = 'Y')
                OR (feed = 'A' AND airline_icao = code)
        )
        ELSE (SELECT count(*) FROM type_codes
            WHERE type_codes.code_kind = kind AND type_code = code)
    END AS matches
    FROM used
)
SELECT * FROM counted WHERE matches != 1
