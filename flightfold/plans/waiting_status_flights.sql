-- uses: status_mark
SELECT * FROM status_flights WHERE flight_sent_utc_datetime > (SELECT mark FROM status_mark)
