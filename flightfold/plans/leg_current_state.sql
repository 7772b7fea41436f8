-- uses: legs_in_utc
SELECT flight_transid, leg_dep_apt AS dep_apt, leg_arr_apt AS arr_apt,
    arg_max(flight_kind, place) AS flight_kind, arg_max(std, place) AS std,
    arg_max(atd, place) AS atd, arg_max(sta, place) AS sta, arg_max(eta, place) AS eta,
    arg_max(ata, place) AS ata, arg_max(leg_aircraft_reg_act, place) AS aircraft_reg,
    arg_max(leg_dep_gate_act, place) AS dep_gate, arg_max(leg_arr_gate_act, place) AS arr_gate,
    arg_max(leg_dep_delay_stat, place) AS dep_status,
    arg_max(leg_arr_delay_stat, place) AS arr_status,
    arg_max(leg_dep_delay_catid, place) AS delay_category,
    arg_max(leg_arr_divert_apt, place) AS divert_apt,
    count(*) AS reports, count(DISTINCT leg_dep_gate_act) AS dep_gates
FROM (
    SELECT *, row_number() OVER (ORDER BY flight_sent_utc_datetime NULLS FIRST, leg_id) AS place
    FROM legs_in_utc
)
WHERE leg_dep_apt IS NOT NULL AND leg_arr_apt IS NOT NULL
GROUP BY ALL
