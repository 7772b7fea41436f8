-- uses: ranked_log, exportable_rows
WITH marked AS (
    SELECT *, lastupdated > TIMESTAMPTZ '2024-03-28 00:00:00+00' AS is_new FROM ranked_log
), cells AS (
    UNPIVOT (
        SELECT voyageid, place, is_new, list_value(COLUMNS(* EXCLUDE (
            voyageid, place, is_new, lastupdated, feed, slot_id, flight_id, carrier_id, leg_id,
            message_kind, flight_transid, arr_dep
        )))[1]::VARCHAR
        FROM marked
    ) ON COLUMNS(* EXCLUDE (voyageid, place, is_new)) INTO NAME field VALUE shown
), differences AS (
    SELECT voyageid, field FROM cells
    GROUP BY voyageid, field
    HAVING arg_max(shown, (place, shown))
        IS DISTINCT FROM arg_max(shown, (place, shown)) FILTER (WHERE NOT is_new)
), touched AS (
    SELECT voyageid, bool_and(is_new) AS all_new FROM marked
        GROUP BY voyageid HAVING bool_or(is_new)
)
SELECT voyageid,
    CASE WHEN all_new THEN 'new' WHEN count(field) > 0 THEN 'changed' ELSE 'same' END
        AS change_kind,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (WHERE NOT all_new), '')
        AS changed_fields,
    voyageid NOT IN (
        SELECT voyageid FROM exportable_rows
            WHERE lastupdated > TIMESTAMPTZ '2024-03-28 00:00:00+00'
    ) AS withheld
FROM touched LEFT JOIN differences USING (voyageid)
GROUP BY voyageid, all_new
