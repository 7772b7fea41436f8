-- uses: export_rows
SELECT * EXCLUDE (voyageid) FROM export_rows
