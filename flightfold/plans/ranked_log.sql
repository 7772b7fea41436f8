-- The log's keyed rows with their place in log order; fully tied rows share a place.
SELECT *, dense_rank() OVER (
    ORDER BY lastupdated, feed, flight_id NULLS FIRST, leg_id NULLS FIRST,
        carrier_id NULLS FIRST, slot_id NULLS FIRST
) AS place
FROM schedule_log
WHERE voyageid IS NOT NULL
