-- uses: voyage_states
WITH flights AS (
    FROM voyage_states
    WHERE codeshare = 0 AND pax_flight = 1 AND origin_status IS DISTINCT FROM 'CX'
        AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
)
SELECT a.voyageid, count(d.voyageid) AS connections,
    count(DISTINCT d.destination_iata) AS destinations, min(d.std) AS first_departure
FROM flights AS a
LEFT JOIN flights AS d ON d.arr_dep = 'D' AND d.origin_iata = a.destination_iata
    AND d.destination_iata != a.origin_iata
    AND epoch(d.std) BETWEEN epoch(a.sta) + 45 * 60 AND epoch(a.sta) + 240 * 60
WHERE a.arr_dep = 'A' AND a.sta IS NOT NULL
GROUP BY a.voyageid
