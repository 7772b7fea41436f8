-- uses: states_after_each_update
WITH cells AS (
    SELECT voyageid, lastupdated, field_name, epoch_us(moment)::VARCHAR AS exact_value,
        strftime(timezone('UTC', moment), '%Y-%m-%d %H:%M:%S') AS shown
    FROM states_after_each_update UNPIVOT (moment FOR field_name IN (std, sta, etd, atd, ata))
    UNION ALL
    SELECT voyageid, lastupdated, field_name, code, code
    FROM states_after_each_update
    UNPIVOT (code FOR field_name IN (aircraft_iata, origin_status, destination_status))
)
SELECT voyageid, lastupdated AS changed_at, field_name, lag(shown) OVER w AS old_value,
    shown AS new_value
FROM cells
WINDOW w AS (PARTITION BY voyageid, field_name ORDER BY lastupdated)
QUALIFY exact_value IS DISTINCT FROM lag(exact_value) OVER w
