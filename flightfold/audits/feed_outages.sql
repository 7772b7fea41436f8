-- uses: alarm_limits
SELECT feed_name, lag(modified_at) OVER (PARTITION BY feed_name ORDER BY modified_at)
    AS silent_from,
    modified_at AS silent_until, (epoch(modified_at) - epoch(silent_from)) / 60 AS silent_minutes,
    if(silent_minutes > critical, 'CRITICAL', 'WARNING') AS level
FROM stored_files JOIN alarm_limits ON starts_with(folder || '/', 'archive/' || feed_name || '/')
WHERE NOT is_folder
QUALIFY silent_minutes > warning
