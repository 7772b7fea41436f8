-- uses: ranked_log
SELECT voyageid, feed, arg_max(
    COLUMNS(* EXCLUDE (voyageid, feed, place)), (place, COLUMNS(* EXCLUDE (voyageid, feed, place)))
)
FROM ranked_log
GROUP BY voyageid, feed
