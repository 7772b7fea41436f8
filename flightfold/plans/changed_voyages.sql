-- uses: changed_voyage_rows
SELECT voyageid, max(lastupdated) AS last_change FROM changed_voyage_rows GROUP BY voyageid
