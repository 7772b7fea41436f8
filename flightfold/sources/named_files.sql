-- The store's files, with the feed whose kind of name each has.
SELECT *, CASE
    WHEN regexp_full_match(file_name, '(?is).*slotroll\d+_\d{8}\.csv') THEN 'slot'
    WHEN regexp_full_match(file_name, '(?is)\d+_(sh)?\d{4}(_\d\d){5}.*\.xml') THEN 'status'
END AS name_kind
FROM stored_files
WHERE NOT is_folder
