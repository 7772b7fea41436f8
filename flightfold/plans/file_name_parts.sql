-- uses: named_files
WITH parsed AS (
    SELECT *, if(name_kind = 'slot',
        regexp_extract(file_name, '(?i)slotroll(\d+)_(\d{8})\.csv$', ['number', 'stamp']),
        regexp_extract(file_name, '(?i)^(\d+)_(?:sh)?(\d{4}(?:_\d\d){5})', ['number', 'stamp'])
    ) AS parts
    FROM named_files
    WHERE name_kind IS NOT NULL
)
SELECT folder, file_name, name_kind AS feed_name, parts.number AS name_number,
    replace(parts.stamp, '_', '') AS name_stamp,
    try_strptime(name_stamp[1:8], '%Y%m%d')::DATE AS file_date
FROM parsed
