SELECT payment_id, summons_number, paid_at, amount, channel, batch_no AS posted_batch, event_time,
       plate_id, plate_type, violation_code, violation_precinct, issuer_code, issuer_precinct
FROM ledger LEFT JOIN (
    SELECT * FROM all_facts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY summons_number
        ORDER BY batch_no, event_time, plate_id, plate_type, violation_code, violation_precinct,
                 issuer_code, issuer_precinct)
) USING (summons_number)
