-- uses: ranked_log
WITH facts AS (
    SELECT * EXCLUDE (
        slot_id, flight_id, carrier_id, leg_id, lastupdated, message_kind, flight_transid, arr_dep
    )
    FROM ranked_log
), claims AS (
    SELECT voyageid, feed, max(
        CASE WHEN COLUMNS(* EXCLUDE (voyageid, feed, place)) IS NOT NULL
        THEN {'place': place, 'shown': COLUMNS(* EXCLUDE (voyageid, feed, place))} END
    )::STRUCT(place BIGINT, shown VARCHAR)
    FROM facts
    GROUP BY voyageid, feed
), winners AS (
    SELECT voyageid, field_name, claim.place AS place,
        coalesce(lead(claim.shown) OVER latest_first != claim.shown, false) AS overrides_other_feed
    FROM (UNPIVOT claims ON COLUMNS(* EXCLUDE (voyageid, feed)) INTO NAME field_name VALUE claim)
    WINDOW latest_first AS (PARTITION BY voyageid, field_name ORDER BY claim.place DESC)
    QUALIFY row_number() OVER latest_first = 1
)
SELECT DISTINCT voyageid, field_name, feed, slot_id, flight_id, carrier_id, leg_id, lastupdated,
    file_name AS slot_file, file_name IS NOT NULL OR flight_kind IS NOT NULL AS raw_kept,
    overrides_other_feed
FROM winners
JOIN ranked_log USING (voyageid, place)
LEFT JOIN slot_rows USING (slot_id)
LEFT JOIN status_flights USING (flight_id)
