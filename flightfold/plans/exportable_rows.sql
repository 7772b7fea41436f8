SELECT * FROM schedule_log
WHERE voyageid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM type_codes
    WHERE code_kind = 'service' AND service_type_exclude IS NOT NULL AND type_code = flight_type
)
