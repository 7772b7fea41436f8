-- uses: ranked_log
SELECT voyageid, to_timestamp(epoch(arg_max(sta, (place, sta))) + 7200) AS deadline,
    min(lastupdated) FILTER (WHERE ata IS NOT NULL OR destination_status = 'CX') AS resolved_at
FROM ranked_log
WHERE arr_dep = 'A'
GROUP BY voyageid
HAVING deadline < (SELECT max(lastupdated) FROM schedule_log)
    AND (resolved_at IS NULL OR resolved_at > deadline)
