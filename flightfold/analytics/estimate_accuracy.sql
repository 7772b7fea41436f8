-- uses: voyage_states, ranked_log
WITH departed AS (
    SELECT voyageid, airline_iata, atd, unnest([15, 60, 180]) AS lead_minutes
    FROM voyage_states
    WHERE arr_dep = 'D' AND codeshare = 0 AND atd IS NOT NULL AND airline_iata IS NOT NULL
), errors AS (
    SELECT d.airline_iata, lead_minutes,
        abs(epoch(arg_max(etd, (place, etd))) - epoch(d.atd)) / 60 AS distance
    FROM departed AS d
    LEFT JOIN ranked_log AS r
        ON r.voyageid = d.voyageid AND epoch(lastupdated) <= epoch(d.atd) - 60 * lead_minutes
    GROUP BY d.voyageid, d.airline_iata, d.atd, lead_minutes
)
SELECT airline_iata, lead_minutes, count(*) AS voyages, count(distance) AS estimated,
    count(*) FILTER (WHERE distance <= 15) AS within_15, avg(distance) AS mean_abs_error
FROM errors
GROUP BY ALL
