-- uses: voyage_states
WITH movements AS (
    SELECT airport_iata, arr_dep, if(arr_dep = 'D', coalesce(atd, std), coalesce(ata, sta)) AS moved
    FROM voyage_states
    WHERE codeshare = 0 AND arr_dep IN ('A', 'D') AND airport_iata IS NOT NULL
        AND origin_status IS DISTINCT FROM 'CX' AND moved IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY airport_iata ORDER BY epoch_us(moved)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS in_hour
    FROM movements
)
SELECT airport_iata, timezone('UTC', moved)::DATE AS movement_date,
    count(*) FILTER (WHERE arr_dep = 'A') AS arrivals,
    count(*) FILTER (WHERE arr_dep = 'D') AS departures,
    first(moved ORDER BY in_hour DESC, moved) AS peak_start, max(in_hour) AS peak_movements
FROM counted
GROUP BY ALL
