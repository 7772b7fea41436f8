-- uses: legs_at_airports
SELECT * FROM legs_at_airports
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY dep_id, arr_id) = 1
