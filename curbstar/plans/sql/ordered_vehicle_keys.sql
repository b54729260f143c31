SELECT row_number() OVER (ORDER BY min(batch_no), plate_id NULLS FIRST, plate_type NULLS FIRST) AS vehicle_sk,
       plate_id, plate_type, min(batch_no) AS first_batch
FROM staged
GROUP BY plate_id, plate_type
