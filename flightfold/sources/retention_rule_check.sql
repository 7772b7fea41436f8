WITH parts AS (
    SELECT line_no, [regexp_replace(f, '^\s+|\s+$', '', 'g') FOR f IN split(rule_text, '|')] AS f
    FROM retention_rules
), usable AS (
    SELECT line_no, if(f[7] IN ('Y', 'y'), 'active', 'inactive') AS state, f[1] AS action,
        f[2] AS pattern, try_cast(f[3] AS INT) AS days, f[4] AS method, f[5] AS source_folder,
        f[6] AS target_folder
    FROM parts
    WHERE len(f) >= 7 AND regexp_full_match(f[3], '[+-]?\d+') AND try_cast(f[3] AS INT) IS NOT NULL
        AND try(regexp_matches('', f[2])) IS NOT NULL
)
SELECT line_no, coalesce(state, 'malformed') AS rule_state, usable.* EXCLUDE (line_no, state)
FROM parts LEFT JOIN usable USING (line_no)
