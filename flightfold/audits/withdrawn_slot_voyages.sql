WITH lines AS (
    SELECT *, translate(
        left(file_name, -12), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS series
    FROM slot_rows
), newest AS (
    SELECT voyageid, lines.*
    FROM (FROM schedule_log UNION ALL FROM slot_staging) AS scheduled
    JOIN lines ON lines.slot_id = scheduled.slot_id
    WHERE voyageid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY voyageid ORDER BY file_date DESC, lines.slot_id DESC
    ) = 1
), checked AS (
    SELECT *, (
        SELECT max(file_date) FROM (SELECT DISTINCT series, file_date FROM lines) AS later
        WHERE later.series = newest.series
            AND later.file_date > newest.file_date AND later.file_date <= newest.slot_date
    ) AS checked_on
    FROM newest
)
SELECT voyageid, slot_id, slot_date, file_date AS listed_on, checked_on,
    EXISTS (FROM schedule_log WHERE voyageid = checked.voyageid AND feed = 'O') AS has_status
FROM checked
WHERE checked_on IS NOT NULL AND NOT EXISTS (
    FROM lines
    WHERE series = checked.series AND file_date = checked_on AND slot_date = checked.slot_date
        AND airport IS NOT DISTINCT FROM checked.airport
        AND arrdep IS NOT DISTINCT FROM checked.arrdep
        AND operator_code IS NOT DISTINCT FROM checked.operator_code
        AND flightnumber IS NOT DISTINCT FROM checked.flightnumber
        AND last_next_iata IS NOT DISTINCT FROM checked.last_next_iata
)
