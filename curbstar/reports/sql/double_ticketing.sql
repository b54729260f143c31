SELECT plate_id, plate_type, violation_code, ticket_date, count(DISTINCT summons_number) AS summons_count,
       min(summons_number) AS first_summons, count(DISTINCT (issuer_code, issuer_precinct)) AS officers,
       ((summons_count - 1) * max(fine))::DECIMAL(20, 2) AS extra_fines
FROM facts
GROUP BY plate_id, plate_type, violation_code, ticket_date
HAVING summons_count > 1
