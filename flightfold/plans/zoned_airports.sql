SELECT *, if(airport_timezone_name IN (SELECT name FROM pg_timezone_names()),
    airport_timezone_name, NULL) AS known_zone
FROM airports
