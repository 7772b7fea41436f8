SELECT flight_id, flight_transid, max(flight_sent_utc_datetime) OVER (
        ORDER BY flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior_mark,
    (epoch(prior_mark) - epoch(flight_sent_utc_datetime)) / 60 AS minutes_late
FROM status_flights
QUALIFY flight_sent_utc_datetime < prior_mark
