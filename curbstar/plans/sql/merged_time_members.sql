SELECT * EXCLUDE (batch_no), min(batch_no) OVER member AS first_batch
FROM time_offers
WINDOW member AS (PARTITION BY event_time)
QUALIFY batch_no = max(batch_no) OVER member
