SELECT feed, column_name, count(*) AS row_count, count(*) - count(shown) AS null_count,
    count(DISTINCT shown) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM schedule_log)
UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
GROUP BY ALL
