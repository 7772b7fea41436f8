-- uses: voyage_states
SELECT * FROM voyage_states
JOIN (SELECT voyageid, count(*) AS log_rows FROM schedule_log GROUP BY voyageid) USING (voyageid)
