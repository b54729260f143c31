SELECT *,
    sum(tickets) OVER (
        PARTITION BY violation_precinct ORDER BY ticket_date RANGE INTERVAL 6 DAYS PRECEDING
    ) / 7 AS week_average,
    (sum(total_fines) OVER (
        PARTITION BY violation_precinct, year(ticket_date) ORDER BY ticket_date
    ))::DECIMAL(20, 2) AS fines_to_date
FROM (
    SELECT violation_precinct, ticket_date, count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
    FROM facts GROUP BY ALL
)
