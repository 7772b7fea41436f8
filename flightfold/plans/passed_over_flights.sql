-- uses: status_mark
SELECT * FROM status_flights ANTI JOIN schedule_log USING (flight_id)
WHERE flight_sent_utc_datetime <= (SELECT mark FROM status_mark)
