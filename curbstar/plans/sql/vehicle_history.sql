WITH changes AS (
    SELECT *, [vehicle_body_type, vehicle_make, vehicle_expiration_date, vehicle_color, registration_state,
               unregistered_vehicle::VARCHAR, vehicle_year::VARCHAR] AS attributes
    FROM vehicle_offers
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY plate_id, plate_type ORDER BY batch_no)
)
SELECT * EXCLUDE (batch_no, attributes), (row_number() OVER vehicle)::INTEGER AS version_no,
       batch_no AS from_batch, lead(batch_no) OVER vehicle AS to_batch
FROM changes
WINDOW vehicle AS (PARTITION BY plate_id, plate_type ORDER BY batch_no)
