SELECT batch_no, summons_number, issue_date, violation_time, plate_id, plate_type, violation_code,
       violation_precinct, issuer_code, issuer_precinct, CASE
    WHEN ticket_date IS NULL THEN 'bad_date'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN plate_id IS NULL OR plate_type IS NULL THEN 'null_vehicle_key'
    WHEN violation_code IS NULL OR violation_precinct IS NULL THEN 'null_violation_key'
    ELSE 'null_issuer_key'
END AS reason
FROM (SELECT DISTINCT * FROM deliveries WHERE NOT is_fact)
