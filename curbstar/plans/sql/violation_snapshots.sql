WITH succession AS (
    SELECT batch_no, lag(batch_no, 1, 0) OVER (ORDER BY batch_no) AS previous_batch
    FROM ticket_batches GROUP BY batch_no
)
SELECT offer.*, EXISTS (
    SELECT 1 FROM violation_offers AS held
    WHERE held.batch_no = previous_batch
      AND held.violation_code = offer.violation_code AND held.violation_precinct = offer.violation_precinct
) AS was_known
FROM violation_offers AS offer JOIN succession USING (batch_no)
