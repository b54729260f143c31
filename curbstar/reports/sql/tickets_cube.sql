SELECT grouping(quarter) = 0 AS by_quarter, grouping(i.issuing_agency) = 0 AS by_agency,
       grouping(v.vehicle_body_type) = 0 AS by_body_type, quarter, i.issuing_agency, v.vehicle_body_type,
       count(*) AS tickets, count(DISTINCT (plate_id, plate_type)) AS vehicles,
       sum(fine)::DECIMAL(20, 2) AS total_fines
FROM facts
JOIN minutes USING (event_time)
JOIN vehicles AS v USING (plate_id, plate_type)
JOIN issuers AS i USING (issuer_code, issuer_precinct)
GROUP BY CUBE (quarter, i.issuing_agency, v.vehicle_body_type)
HAVING count(*) > 0
