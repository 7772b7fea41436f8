-- uses: status_schedule_rows, status_mark
SELECT * FROM status_schedule_rows WHERE lastupdated > (SELECT mark FROM status_mark)
