-- uses: ranked_log, voyage_guids
WITH marked AS (
    SELECT *, coalesce(
        slot_id IN (SELECT slot_id FROM slot_rows WHERE file_date IN ('2024-03-28', '2024-03-29'))
        OR flight_id IN (
            SELECT flight_id FROM status_flights
            WHERE flight_sent_utc_datetime >= '2024-03-29 06:00:00+00'
                AND flight_sent_utc_datetime < '2024-03-29 12:00:00+00'
        )
        OR feed = 'O' AND lastupdated >= '2024-03-29 06:00:00+00'
            AND lastupdated < '2024-03-29 12:00:00+00',
        false
    ) AS is_removed
    FROM ranked_log
), cells AS (
    UNPIVOT (
        SELECT voyageid, place, is_removed, list_value(COLUMNS(* EXCLUDE (
            voyageid, place, is_removed, lastupdated, feed, slot_id, flight_id, carrier_id, leg_id,
            message_kind, flight_transid, arr_dep
        )))[1]::VARCHAR
        FROM marked
    ) ON COLUMNS(* EXCLUDE (voyageid, place, is_removed)) INTO NAME field VALUE shown
), ranked_cells AS (
    SELECT *, (
        place, if(field IN ('codeshare', 'seats', 'pax', 'pax_flight'), try(shown::INT), 0), shown
    ) AS standing
    FROM cells
), differences AS (
    SELECT voyageid, field, arg_max(shown, standing) FILTER (WHERE NOT is_removed) AS remaining
    FROM ranked_cells
    GROUP BY voyageid, field
    HAVING arg_max(shown, standing) IS DISTINCT FROM remaining
), touched AS (
    SELECT voyageid, count(*) FILTER (WHERE is_removed) AS rows_removed,
        bool_and(is_removed) AS is_gone
    FROM marked
    GROUP BY voyageid
    HAVING rows_removed > 0
)
SELECT voyageid, voyage_guid,
    CASE WHEN is_gone THEN 'retract' WHEN count(field) > 0 THEN 'correct' ELSE 'keep' END AS action,
    rows_removed,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (WHERE NOT is_gone), '')
        AS changed_fields,
    coalesce(
        string_agg(field, ',' ORDER BY field) FILTER (WHERE NOT is_gone AND remaining IS NULL), ''
    ) AS cleared_fields
FROM touched JOIN voyage_guids USING (voyageid) LEFT JOIN differences USING (voyageid)
GROUP BY voyageid, voyage_guid, rows_removed, is_gone
