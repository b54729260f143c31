SELECT DISTINCT summons_number, issue_date, violation_time, event_time, clock_time
FROM deliveries WHERE batch_no = 0
