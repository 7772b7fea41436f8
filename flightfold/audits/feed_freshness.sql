-- uses: alarm_limits
WITH checks AS (
    SELECT *, timezone('UTC', unnest(
        generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-09', INTERVAL 1 HOUR)
    )) AS checked_at
    FROM alarm_limits
), archived AS (
    SELECT split_part(folder, '/', 2) AS feed, epoch(modified_at) AS modified
    FROM stored_files
    WHERE NOT is_folder AND starts_with(folder, 'archive/')
)
SELECT feed_name, checked_at,
    count(*) FILTER (WHERE epoch(checked_at) - modified < 60 * warning) AS warning_files,
    count(*) FILTER (WHERE epoch(checked_at) - modified < 60 * critical) AS critical_files,
    CASE WHEN warning_files > 0 THEN 'OK' WHEN critical_files > 0 THEN 'WARNING' ELSE 'CRITICAL' END
        AS level,
    list_position(['OK', 'WARNING', 'CRITICAL'], level) - 1 AS exit_code
FROM checks LEFT JOIN archived ON feed = feed_name AND modified <= epoch(checked_at)
GROUP BY feed_name, checked_at
