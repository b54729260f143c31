SELECT * EXCLUDE (batch_no), min(batch_no) OVER member AS first_batch
FROM violation_offers
WINDOW member AS (PARTITION BY violation_code, violation_precinct)
QUALIFY batch_no = max(batch_no) OVER member
