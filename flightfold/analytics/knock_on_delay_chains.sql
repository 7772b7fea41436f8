-- uses: leg_current_state, aircraft_turnarounds
WITH RECURSIVE late AS (
    SELECT [flight_transid, dep_apt, arr_apt] AS leg, (epoch(atd) - epoch(std)) / 60
        AS delay_minutes,
        epoch(ata) - epoch(sta) > 900 AS arrived_late
    FROM leg_current_state
    WHERE aircraft_reg IS NOT NULL AND delay_minutes > 15
), inherited AS (
    SELECT leg AS parent, [out_transid, airport, to_apt] AS child
    FROM aircraft_turnarounds JOIN late ON leg = [in_transid, from_apt, airport]
    WHERE ground_minutes <= 120 AND arrived_late
), chains AS (
    SELECT leg, leg AS root, 0 AS depth FROM late ANTI JOIN inherited ON child = leg
    UNION ALL
    SELECT child, root, depth + 1 FROM chains JOIN inherited ON parent = leg
)
SELECT leg[1] AS flight_transid, leg[2] AS dep_apt, leg[3] AS arr_apt, root[1] AS root_transid,
    root[2] AS root_dep_apt, root[3] AS root_arr_apt, depth, delay_minutes
FROM chains JOIN late USING (leg)
