-- uses: voyage_states
SELECT * EXCLUDE (
        feed, slot_id, flight_id, carrier_id, leg_id, message_kind, flight_transid, arr_dep, h
    ),
    concat_ws(
        '-', h[1:8], h[9:12], '5' || h[14:16],
        lower(hex(8 + ('0x' || h[17])::INT % 4)) || h[18:20], h[21:32]
    ) AS voyage_guid
FROM (
    SELECT *, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(voyageid)) AS h
    FROM voyage_states
)
