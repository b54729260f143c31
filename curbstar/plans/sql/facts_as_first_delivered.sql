SELECT summons_number, event_time, plate_id, plate_type, violation_code, violation_precinct,
       issuer_code, issuer_precinct, fine_amount, year, month
FROM all_facts
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY summons_number)
