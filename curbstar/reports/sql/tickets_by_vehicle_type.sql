SELECT v.vehicle_body_type, count(*) AS tickets, count(DISTINCT (plate_id, plate_type)) AS vehicles,
       sum(fine)::DECIMAL(20, 2) AS total_fines, count(*) / sum(count(*)) OVER () AS ticket_share
FROM facts JOIN vehicles AS v USING (plate_id, plate_type)
GROUP BY v.vehicle_body_type
