SELECT batch_no, summons_number, event_time, concat_ws(',',
    CASE WHEN vehicles.plate_id IS NULL THEN 'vehicle' END,
    CASE WHEN violations.violation_code IS NULL THEN 'violation' END,
    CASE WHEN issuers.issuer_code IS NULL THEN 'issuer' END,
    CASE WHEN minutes.event_time IS NULL THEN 'time' END
) AS unresolved, fine_amount
FROM staged
LEFT JOIN vehicles USING (plate_id, plate_type)
LEFT JOIN violations USING (violation_code, violation_precinct)
LEFT JOIN issuers USING (issuer_code, issuer_precinct)
LEFT JOIN minutes USING (event_time)
WHERE batch_no > 0
