SELECT * EXCLUDE (batch_no), min(batch_no) OVER member AS first_batch
FROM vehicle_offers
WINDOW member AS (PARTITION BY plate_id, plate_type)
QUALIFY batch_no = max(batch_no) OVER member
