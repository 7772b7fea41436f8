-- uses: export_rows, exportable_rows
SELECT * EXCLUDE (voyageid) FROM export_rows SEMI JOIN exportable_rows USING (voyageid)
