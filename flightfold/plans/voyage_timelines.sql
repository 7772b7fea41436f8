-- uses: ranked_log
SELECT voyageid, lastupdated, feed, flight_id, leg_id, carrier_id, slot_id, count(*) AS log_rows,
    row_number() OVER (PARTITION BY voyageid ORDER BY place) AS step
FROM ranked_log
GROUP BY voyageid, lastupdated, feed, flight_id, leg_id, carrier_id, slot_id, place
