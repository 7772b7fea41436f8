-- Each leg of a stored flight with its times in UTC, once per pair of matching airport rows.
-- uses: zoned_airports
SELECT status_legs.*, status_flights.*, dep.airport_id AS dep_id, arr.airport_id AS arr_id,
    dep.airport_icao AS origin_icao, arr.airport_icao AS destination_icao,
    if(flight_utcloc = 'UTC', 'UTC', dep.known_zone) AS dep_zone,
    if(flight_utcloc = 'UTC', 'UTC', arr.known_zone) AS arr_zone,
    timezone(dep_zone, leg_dep_datetime_schd_datetime) AS std,
    timezone(dep_zone, leg_dep_datetime_est_datetime) AS etd,
    timezone(dep_zone, leg_dep_datetime_act_datetime) AS atd,
    timezone(dep_zone, leg_dep_offblock_act_datetime) AS off_time,
    timezone(dep_zone, leg_dep_airborne_act_datetime) AS out_time,
    timezone(arr_zone, leg_arr_down_act_datetime) AS down_time,
    timezone(arr_zone, leg_arr_onblock_act_datetime) AS on_time,
    timezone(arr_zone, leg_arr_datetime_schd_datetime) AS sta,
    timezone(arr_zone, leg_arr_datetime_est_datetime) AS eta,
    timezone(arr_zone, leg_arr_datetime_act_datetime) AS ata
FROM status_legs
JOIN status_flights ON flight_id = leg_flight_id
LEFT JOIN zoned_airports AS dep ON dep.airport_iata = leg_dep_apt
LEFT JOIN zoned_airports AS arr ON arr.airport_iata = leg_arr_apt
