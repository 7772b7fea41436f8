SELECT key_name, key_value, count(*) AS estimated_rows
FROM schedule_log
UNPIVOT (key_value FOR key_name IN (voyageid, flight_transid, airline_iata, origin_iata))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM schedule_log)
