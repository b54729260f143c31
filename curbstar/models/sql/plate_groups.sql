WITH RECURSIVE members AS (SELECT * FROM vehicles WHERE plate_id IS NOT NULL AND plate_type IS NOT NULL),
links AS (
    SELECT plate_type, a.plate_id, b.plate_id AS other
    FROM members AS a JOIN members AS b USING (plate_type, registration_state, vehicle_make, vehicle_year)
    WHERE length(a.plate_id) = length(b.plate_id)
      AND len([i FOR i IN range(1, length(a.plate_id) + 1) IF a.plate_id[i] <> b.plate_id[i]]) = 1
),
reach AS (
    SELECT plate_id, plate_type, plate_id AS reached FROM members
    UNION
    SELECT r.plate_id, r.plate_type, other
    FROM reach AS r JOIN links AS l ON l.plate_type = r.plate_type AND l.plate_id = reached
)
SELECT plate_id, plate_type, min(reached) AS group_plate, count(*) AS group_size
FROM reach GROUP BY plate_id, plate_type
