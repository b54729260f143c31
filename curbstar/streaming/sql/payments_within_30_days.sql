SELECT DISTINCT payment_id, summons_number, event_time, paid_at, amount
FROM staged JOIN ledger USING (summons_number)
WHERE batch_no > 0 AND paid_at BETWEEN event_time AND event_time + INTERVAL 30 DAYS
