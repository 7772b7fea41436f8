-- uses: voyage_states, voyage_states_per_feed
SELECT state.airport_iata, state.flight_date,
    count(*) FILTER (WHERE a.feed IS NOT NULL AND o.feed IS NULL) AS slot_only,
    count(*) FILTER (WHERE a.feed IS NULL AND o.feed IS NOT NULL) AS status_only,
    count(*) FILTER (WHERE a.feed IS NOT NULL AND o.feed IS NOT NULL) AS in_both,
    count(*) FILTER (WHERE abs(
        if(state.arr_dep = 'D', epoch(a.std) - epoch(o.std), epoch(a.sta) - epoch(o.sta))
    ) > 900) AS time_differs,
    count(*) FILTER (WHERE a.aircraft_iata != o.aircraft_iata) AS aircraft_differs
FROM voyage_states AS state
LEFT JOIN (FROM voyage_states_per_feed WHERE feed = 'A') AS a USING (voyageid)
LEFT JOIN (FROM voyage_states_per_feed WHERE feed = 'O') AS o USING (voyageid)
WHERE state.airport_iata IS NOT NULL AND state.flight_date IS NOT NULL
GROUP BY ALL
