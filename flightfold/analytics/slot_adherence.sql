-- uses: voyage_states_per_feed
WITH timed AS (
    SELECT voyageid, feed, origin_iata, destination_iata, arr_dep, airline_iata,
        ltrim(trim(flightnumber, ' '), '0') AS number,
        if(arr_dep = 'D', std, sta) AS planned, if(arr_dep = 'D', atd, ata) AS actual
    FROM voyage_states_per_feed
    WHERE arr_dep IN ('A', 'D')
)
SELECT s.voyageid, s.planned AS slot_at,
    first(m.actual ORDER BY abs(epoch(m.actual) - epoch(s.planned)), m.actual) AS actual_at,
    (epoch(actual_at) - epoch(slot_at)) / 60 AS offset_minutes,
    CASE
        WHEN abs(offset_minutes) <= 15 THEN 'on_slot'
        WHEN abs(offset_minutes) > 15 THEN 'off_slot'
        ELSE 'unmatched'
    END AS outcome
FROM timed AS s
LEFT JOIN timed AS m ON m.feed = 'O' AND m.origin_iata = s.origin_iata
    AND m.destination_iata = s.destination_iata AND m.arr_dep = s.arr_dep
    AND m.airline_iata = s.airline_iata AND m.number = s.number
    AND epoch(m.actual) BETWEEN epoch(s.planned) - 43200 AND epoch(s.planned) + 43200
WHERE s.feed = 'A' AND s.planned IS NOT NULL
GROUP BY s.voyageid, s.planned
