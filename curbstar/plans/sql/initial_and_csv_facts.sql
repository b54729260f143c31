SELECT summons_number, event_time, plate_id, plate_type, violation_code, violation_precinct,
       issuer_code, issuer_precinct, fine_amount, year, month
FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM csv_facts)
