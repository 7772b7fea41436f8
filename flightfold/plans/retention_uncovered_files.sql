-- uses: rule_matches
SELECT folder, count(*) AS entries, count(*) FILTER (WHERE covered IS NULL) AS uncovered,
    coalesce(sum(size_bytes) FILTER (WHERE covered IS NULL), 0)::BIGINT AS uncovered_bytes,
    min(modified_at) FILTER (WHERE covered IS NULL) AS oldest_uncovered
FROM stored_files
LEFT JOIN (SELECT DISTINCT folder, file_name, true AS covered FROM rule_matches)
    USING (folder, file_name)
GROUP BY folder
