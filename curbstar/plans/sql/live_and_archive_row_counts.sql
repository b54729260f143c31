WITH counts AS (
    SELECT star,
           count(DISTINCT (plate_id, plate_type)) FILTER (is_fact) AS vehicles,
           count(DISTINCT (violation_code, violation_precinct)) FILTER (is_fact) AS violations,
           count(DISTINCT (issuer_code, issuer_precinct)) FILTER (is_fact) AS issuers,
           count(DISTINCT event_time) AS minutes, count(event_time) AS facts,
           coalesce(sum(fine), 0)::DECIMAL(20, 2) AS fines
    FROM (VALUES ('live'), ('archive')) AS stars(star)
    LEFT JOIN all_facts ON star = if(event_time < TIMESTAMP '2023-07-01', 'archive', 'live')
    GROUP BY star
)
SELECT star, 'fact_tickets' AS table_name, facts AS row_count, fines AS total_fines FROM counts
UNION ALL SELECT star, 'dim_vehicle', vehicles, NULL FROM counts
UNION ALL SELECT star, 'dim_violation', violations, NULL FROM counts
UNION ALL SELECT star, 'dim_issuer', issuers, NULL FROM counts
UNION ALL SELECT star, 'dim_time', minutes, NULL FROM counts
