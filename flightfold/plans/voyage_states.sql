-- uses: ranked_log
SELECT voyageid,
    arg_max(COLUMNS(* EXCLUDE (voyageid, place)), (place, COLUMNS(* EXCLUDE (voyageid, place))))
FROM ranked_log
GROUP BY voyageid
