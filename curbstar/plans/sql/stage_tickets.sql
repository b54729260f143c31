SELECT * EXCLUDE (batch_no, ticket_date, clock_time, is_fact, fine) FROM staged WHERE batch_no = 0
