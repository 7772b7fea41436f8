-- uses: rule_matches
WITH dated AS (
    SELECT *, if(method IN ('t', 'T'), timezone('UTC', modified_at), CASE
        WHEN regexp_matches(file_name, '\d{8}')
            THEN try_strptime(regexp_extract(file_name, '\d{8}'), '%Y%m%d')
        WHEN regexp_matches(file_name, '\d{4}-\d\d-\d\d')
            THEN try_strptime(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), '%Y-%m-%d')
        ELSE try_strptime(regexp_extract(file_name, '\d{4}_\d\d_\d\d'), '%Y_%m_%d')
    END)::DATE AS item_date
    FROM rule_matches
), judged AS (
    SELECT *, CASE
        WHEN item_date IS NULL THEN 'bad_date'
        WHEN DATE '2024-04-09' - item_date <= days THEN NULL
        WHEN action IN ('DELETE_FILE', 'DELETE_FOLDER', 'MOVE_FILE', 'ARCHIVE_FILE') THEN action
        ELSE 'unknown_action'
    END AS outcome, outcome NOT IN ('bad_date', 'unknown_action') AS is_actioned
    FROM dated
)
SELECT * FROM judged AS this
WHERE NOT EXISTS (
    SELECT 1 FROM judged AS other
    WHERE other.folder = this.folder AND other.file_name = this.file_name
        AND other.line_no < this.line_no AND other.is_actioned
)
