-- uses: full_export
SELECT timezone('UTC', lastupdated)::DATE AS change_date, * FROM full_export
WHERE change_date IN ('2024-01-01', '2024-03-10', '2024-03-20', '2024-03-29')
