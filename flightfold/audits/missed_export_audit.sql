-- uses: exportable_rows
WITH flights AS (
    SELECT flight_id, max(lastupdated) AS sent_at, max(max(lastupdated)) OVER (
        ORDER BY flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS loaded_after
    FROM schedule_log
    WHERE feed = 'O' AND flight_id IS NOT NULL
    GROUP BY flight_id
), overtaken AS (
    SELECT flight_id, sent_at, loaded_after, max(merged_at) AS export_mark
    FROM flights
    JOIN (SELECT DISTINCT lastupdated AS merged_at FROM exportable_rows WHERE feed = 'A')
        ON sent_at <= merged_at
        AND merged_at < greatest(loaded_after, sent_at + INTERVAL 40 MINUTE)
    GROUP BY ALL
), changes AS (
    SELECT *, max(lastupdated) OVER (PARTITION BY voyageid) AS last_change FROM exportable_rows
)
SELECT voyageid, flight_id, sent_at, export_mark,
    coalesce(loaded_after > export_mark, false) AS proven, count(*) AS missed_rows,
    last_change > export_mark AS recovered
FROM changes JOIN overtaken USING (flight_id)
WHERE feed = 'O'
GROUP BY ALL
