-- uses: ranked_log
SELECT as_of, voyageid, arg_max(
    COLUMNS(* EXCLUDE (as_of, voyageid, place)),
    (place, COLUMNS(* EXCLUDE (as_of, voyageid, place)))
)
FROM ranked_log
JOIN (
    VALUES (TIMESTAMPTZ '2024-03-08 12:00:00+00'), (TIMESTAMPTZ '2024-03-15 12:00:00+00'),
        (TIMESTAMPTZ '2024-03-22 12:00:00+00')
) AS moments (as_of) ON lastupdated <= as_of
GROUP BY as_of, voyageid
