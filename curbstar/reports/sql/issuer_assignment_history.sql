WITH days AS (
    SELECT issuer_code, issuer_precinct, issuing_agency, issuer_command, issuer_squad, ticket_date
    FROM staged WHERE issuer_code IS NOT NULL AND issuer_precinct IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
    QUALIFY 1 = row_number() OVER (
        PARTITION BY issuer_code, issuer_precinct, ticket_date
        ORDER BY count(DISTINCT summons_number) DESC, issuing_agency DESC, issuer_command DESC, issuer_squad DESC)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY issuer_code, issuer_precinct ORDER BY ticket_date)
        - row_number() OVER (
            PARTITION BY issuer_code, issuer_precinct, issuing_agency, issuer_command, issuer_squad
            ORDER BY ticket_date) AS island
    FROM days
)
SELECT issuer_code, issuer_precinct, issuing_agency, issuer_command, issuer_squad,
       min(ticket_date) AS first_date, max(ticket_date) AS last_date, count(*) AS active_days,
       lead(min(ticket_date)) OVER (
           PARTITION BY issuer_code, issuer_precinct ORDER BY min(ticket_date)) AS next_date
FROM islands GROUP BY 1, 2, 3, 4, 5, island
