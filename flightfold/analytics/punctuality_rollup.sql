-- uses: voyage_states
WITH flights AS (
    SELECT unnest(['airline', 'airport', 'total']) AS level, arr_dep,
        unnest([airport_iata, airport_iata, '*']) AS airport,
        unnest([airline_iata, '*', '*']) AS airline,
        origin_status IS NOT DISTINCT FROM 'CX' AS is_cancelled,
        if(arr_dep = 'D', epoch(atd) - epoch(std), epoch(ata) - epoch(sta)) / 60 AS delay
    FROM voyage_states
    WHERE codeshare = 0 AND arr_dep IN ('A', 'D') AND airport_iata IS NOT NULL
        AND airline_iata IS NOT NULL
)
SELECT level, arr_dep, airport AS airport_iata, airline AS airline_iata, count(*) AS voyages,
    count(*) FILTER (WHERE is_cancelled) AS cancelled,
    count(delay) FILTER (WHERE NOT is_cancelled) AS measured,
    count(*) FILTER (WHERE NOT is_cancelled AND delay <= 15) AS on_time,
    avg(delay) FILTER (WHERE NOT is_cancelled) AS mean_delay
FROM flights
GROUP BY ALL
