SELECT voyageid, timezone('UTC', max(lastupdated))::DATE AS change_date
FROM schedule_log
WHERE voyageid IS NOT NULL
GROUP BY voyageid
HAVING change_date IN ('2024-01-01', '2024-03-10', '2024-03-20', '2024-03-29')
