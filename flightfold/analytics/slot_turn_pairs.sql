-- uses: timed_slot_rows
SELECT a.slot_id AS arrival_slot_id,
    first(d.slot_id ORDER BY d.moment, d.slot_id) AS departure_slot_id,
    min(epoch(d.moment) - epoch(a.moment)) / 60 AS ground_minutes
FROM timed_slot_rows AS a
LEFT JOIN timed_slot_rows AS d ON d.arrdep = 'D' AND d.file_name = a.file_name
    AND d.airport = a.airport AND d.operator_code = a.turn_operator_code
    AND d.flightnumber = a.turn_flightnumber
    AND epoch(d.moment) BETWEEN epoch(a.moment) AND epoch(a.moment) + 86400
WHERE a.arrdep = 'A' AND a.moment IS NOT NULL AND a.turn_operator_code IS NOT NULL
    AND a.turn_flightnumber IS NOT NULL
GROUP BY a.slot_id
