WITH reports AS (
    SELECT *, (epoch(coalesce(atd, etd)) - epoch(std)) / 60 AS delay,
        coalesce(origin_status = 'CX' OR delay >= 60, false) AS alarming
    FROM schedule_log
    WHERE voyageid IS NOT NULL
), compared AS (
    SELECT *, max(if(alarming, lastupdated, NULL)) OVER (PARTITION BY voyageid) AS last_alarm
    FROM reports
)
SELECT voyageid, min(lastupdated) FILTER (WHERE alarming) AS raised_at, max(delay) AS worst_delay,
    bool_or(origin_status IS NOT DISTINCT FROM 'CX') AS ever_cancelled,
    max(lastupdated) FILTER (WHERE delay IS NOT NULL AND lastupdated > last_alarm) AS cleared_at
FROM compared
WHERE last_alarm IS NOT NULL
GROUP BY voyageid
