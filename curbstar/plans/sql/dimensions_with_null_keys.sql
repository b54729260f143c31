SELECT batch_no, summons_number, event_time, concat_ws(',',
    CASE WHEN plate_id IS NULL OR plate_type IS NULL THEN 'vehicle' END,
    CASE WHEN violation_code IS NULL OR violation_precinct IS NULL THEN 'violation' END,
    CASE WHEN issuer_code IS NULL OR issuer_precinct IS NULL THEN 'issuer' END
) AS unresolved, fine_amount
FROM staged
WHERE batch_no > 0
