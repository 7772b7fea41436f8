WITH gaps AS (
    SELECT voyageid, feed, lastupdated,
        epoch(lastupdated) - epoch(lag(lastupdated) OVER w) > 3600 AS after_gap
    FROM schedule_log
    WHERE voyageid IS NOT NULL
    WINDOW w AS (PARTITION BY voyageid ORDER BY lastupdated)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE after_gap) OVER (PARTITION BY voyageid ORDER BY lastupdated)
        AS burst
    FROM gaps
)
SELECT voyageid, min(lastupdated) AS burst_start, max(lastupdated) AS burst_end, count(*)
    AS updates,
    count(*) FILTER (WHERE feed = 'O') AS status_updates
FROM numbered
GROUP BY voyageid, burst
