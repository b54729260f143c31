SELECT plate_id, plate_type, vehicle_body_type, vehicle_make, vehicle_expiration_date, vehicle_color,
       registration_state, unregistered_vehicle, vehicle_year,
       min(event_time) OVER (PARTITION BY plate_id, plate_type) AS first_time, event_time AS last_time
FROM staged
WHERE batch_no > 0 AND plate_id IS NOT NULL AND plate_type IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY plate_id, plate_type
    ORDER BY event_time DESC, summons_number DESC, vehicle_body_type DESC, vehicle_make DESC,
             vehicle_expiration_date DESC, vehicle_color DESC, registration_state DESC,
             unregistered_vehicle DESC, vehicle_year DESC)
