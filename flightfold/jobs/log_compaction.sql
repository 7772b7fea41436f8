-- uses: ranked_log
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM ranked_log)
), filled AS (
    UNPIVOT (
        SELECT row_no, place, voyageid AS owner, COLUMNS(* EXCLUDE (row_no, place))::VARCHAR
        FROM numbered
    ) ON COLUMNS(* EXCLUDE (row_no, place, owner)) INTO NAME field VALUE shown
)
SELECT * EXCLUDE (row_no, place) FROM numbered
WHERE row_no IN (
    SELECT row_no FROM filled QUALIFY place = max(place) OVER (PARTITION BY owner, field)
)
