WITH months AS (
    SELECT violation_code, year, month, count(DISTINCT summons_number) AS tickets FROM all_facts GROUP BY ALL
)
SELECT now.*, coalesce(earlier.tickets, 0) AS prior_tickets,
       (now.tickets - earlier.tickets) / earlier.tickets AS growth
FROM months AS now LEFT JOIN months AS earlier
  ON earlier.violation_code = now.violation_code AND earlier.month = now.month AND earlier.year = now.year - 1
