SELECT *, CASE WHEN regexp_full_match(slot_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN timezone('UTC', slot_date + slot_time::TIME) END AS moment
FROM slot_rows
