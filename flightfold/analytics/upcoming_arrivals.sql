-- uses: voyage_states
WITH due AS (
    SELECT *, rpad(airline_iata, 3, ' ') || lpad(trim(flightnumber, ' '), 4, '0') AS designator
    FROM voyage_states
    WHERE arr_dep = 'A' AND pax_flight = 1 AND ata IS NULL
        AND destination_status IS DISTINCT FROM 'CX'
        AND sta >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
        AND sta < TIMESTAMPTZ '2024-04-01 00:00:00+00'
        AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL AND designator IS NOT NULL
)
SELECT destination_iata, origin_iata,
    if(codeshare = 1 AND operating_flightnumber IS NOT NULL, operating_flightnumber, designator)
        AS operated_as,
    timezone('UTC', sta)::DATE AS arrival_date, min(sta) AS due_at,
    string_agg(DISTINCT designator, ',' ORDER BY designator) AS designators
FROM due
GROUP BY ALL
