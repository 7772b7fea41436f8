WITH RECURSIVE mentions AS (
    SELECT DISTINCT voyageid, flight_transid FROM schedule_log WHERE voyageid IS NOT NULL
), reached AS (
    SELECT voyageid, voyageid AS member FROM mentions
    UNION
    SELECT reached.voyageid, other.voyageid
    FROM reached
    JOIN mentions AS own ON own.voyageid = member
    JOIN mentions AS other USING (flight_transid)
)
SELECT voyageid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY voyageid
