WITH windowed AS (
    SELECT *, to_timestamp(1200 * (floor(epoch(lastupdated) / 1200) - unnest([0, 1, 2])))
        AS window_start
    FROM schedule_log
    WHERE airport_iata IS NOT NULL
)
SELECT window_start, feed, airport_iata, count(*) AS updates, count(*) - count(voyageid) AS keyless,
    count(*) FILTER (WHERE origin_status = 'DL' OR destination_status = 'DL') AS delayed,
    max(lastupdated) AS last_update
FROM windowed
GROUP BY ALL
