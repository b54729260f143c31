SELECT summons_number, event_time, plate_id, plate_type, violation_code, violation_precinct,
       issuer_code, issuer_precinct, fine_amount, year, month
FROM csv_facts
