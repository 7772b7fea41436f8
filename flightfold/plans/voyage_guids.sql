-- uses: export_rows
SELECT voyageid, voyage_guid FROM export_rows
