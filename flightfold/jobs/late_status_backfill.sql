-- uses: status_schedule_rows, status_mark
SELECT * FROM status_schedule_rows ANTI JOIN schedule_log USING (flight_id)
WHERE lastupdated <= (SELECT mark FROM status_mark)
