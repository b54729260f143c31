SELECT summons_number, fine_amount, minutes.*, vehicles.*, violations.*, issuers.*
FROM facts
JOIN minutes USING (event_time)
JOIN vehicles USING (plate_id, plate_type)
JOIN violations USING (violation_code, violation_precinct)
JOIN issuers USING (issuer_code, issuer_precinct)
