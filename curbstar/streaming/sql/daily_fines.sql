SELECT ticket_date, issuing_agency, count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM (SELECT DISTINCT * EXCLUDE (batch_no) FROM staged WHERE batch_no > 0)
GROUP BY ticket_date, issuing_agency
