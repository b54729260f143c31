WITH succession AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn
    FROM (SELECT 0 AS batch_no UNION SELECT batch_no FROM ticket_batches)
),
-- A stay is a run of successive deliveries that all offer the officer. A key with a null never stays.
stays AS (
    SELECT *, CASE WHEN issuer_code IS NULL OR issuer_precinct IS NULL THEN turn
        ELSE turn - row_number() OVER (PARTITION BY issuer_code, issuer_precinct ORDER BY turn) END AS stay
    FROM issuer_offers JOIN succession USING (batch_no)
)
SELECT batch_no, issuer_code, first(stays.issuing_agency) OVER one_stay AS issuing_agency, issuer_command,
       issuer_squad, issuer_precinct, row_number() OVER one_stay > 1 AS was_known
FROM stays
WINDOW one_stay AS (PARTITION BY issuer_code, issuer_precinct, stay ORDER BY turn)
QUALIFY batch_no > 0
