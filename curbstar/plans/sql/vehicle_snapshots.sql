WITH succession AS (
    SELECT batch_no, lag(batch_no, 1, 0) OVER (ORDER BY batch_no) AS previous_batch
    FROM ticket_batches GROUP BY batch_no
)
SELECT offer.*, EXISTS (
    SELECT 1 FROM vehicle_offers AS held
    WHERE held.batch_no = previous_batch
      AND held.plate_id = offer.plate_id AND held.plate_type = offer.plate_type
) AS was_known
FROM vehicle_offers AS offer JOIN succession USING (batch_no)
