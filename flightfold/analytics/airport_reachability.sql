WITH RECURSIVE routes AS (
    SELECT DISTINCT leg_dep_apt AS origin, leg_arr_apt AS destination
    FROM status_legs
    WHERE leg_dep_apt != leg_arr_apt
), served AS (
    SELECT origin AS airport FROM routes UNION SELECT destination FROM routes
), paths (airport, hops, gateway) USING KEY (airport) AS (
    SELECT airport, 0, airport FROM served
    WHERE airport IN (SELECT airport_iata FROM airports WHERE of_interest)
    UNION ALL
    SELECT origin, min(hops) + 1, min(gateway)
    FROM paths JOIN routes ON destination = airport
    WHERE origin NOT IN (SELECT airport FROM recurring.paths)
    GROUP BY origin
)
SELECT * FROM served LEFT JOIN paths USING (airport)
