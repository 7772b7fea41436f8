-- uses: retention_rule_check, rule_sightings
SELECT line_no, rules.rule_state, count(file_name) AS seen,
    count(*) FILTER (WHERE is_actioned) AS actioned,
    coalesce(sum(size_bytes) FILTER (WHERE is_actioned), 0)::BIGINT AS actioned_bytes,
    count(*) FILTER (WHERE NOT is_actioned) AS errors
FROM retention_rule_check AS rules LEFT JOIN rule_sightings USING (line_no)
GROUP BY ALL
