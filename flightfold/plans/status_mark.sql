SELECT coalesce(max(lastupdated), TIMESTAMPTZ '2015-01-01 00:00:00+00') AS mark
FROM schedule_log
WHERE feed = 'O'
