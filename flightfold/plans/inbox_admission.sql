WITH entries AS (
    SELECT folder[7:] AS feed_name, regexp_replace(file_name, '(?i)\.done$', '') AS name,
        bool_or(file_name NOT ILIKE '%.done') AS has_file,
        bool_or(file_name ILIKE '%.done') AS has_marker
    FROM stored_files
    WHERE NOT is_folder AND folder IN ('inbox/slot', 'inbox/status')
    GROUP BY ALL
), stamped AS (
    SELECT *, nullif(if(feed_name = 'slot',
        regexp_extract(name, '(?i)slotroll\d+_(\d{8})\.csv$', 1),
        replace(regexp_extract(name, '(?is)^\d+_(?:sh)?(\d{4}(?:_\d\d){5}).*\.xml$', 1), '_', '')
    ), '') AS name_stamp
    FROM entries
)
SELECT feed_name, name AS file_name,
    CASE
        WHEN name_stamp IS NULL THEN 'bad_name'
        WHEN NOT has_file THEN 'missing_file'
        WHEN NOT has_marker THEN 'no_marker'
        WHEN feed_name = 'slot' AND name IN (SELECT file_name FROM slot_rows) THEN 'already_loaded'
        WHEN feed_name = 'status'
            AND name IN (SELECT file_name FROM file_ledger WHERE ledger = 'status_loaded')
            THEN 'already_loaded'
        ELSE 'ready'
    END AS decision,
    name_stamp,
    if(feed_name = 'slot' AND name_stamp IS NOT NULL,
        regexp_extract(name, '(?i)slotroll(\d+)_\d{8}\.csv$', 1), NULL) AS file_type
FROM stamped
