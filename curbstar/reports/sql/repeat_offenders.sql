SELECT plate_id, plate_type, max(in_span) AS peak_tickets,
       first(ticket_date ORDER BY in_span DESC, ticket_date) AS peak_end,
       count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY plate_id, plate_type ORDER BY ticket_date RANGE INTERVAL 29 DAYS PRECEDING) AS in_span
    FROM facts
)
GROUP BY plate_id, plate_type
HAVING peak_tickets >= 5
