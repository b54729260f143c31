WITH numbers AS (SELECT 0 AS batch_no UNION SELECT batch_no FROM ticket_batches),
so_far AS (
    SELECT n.batch_no,
           count(DISTINCT (plate_id, plate_type)) FILTER (event_time IS NOT NULL) AS vehicles,
           count(DISTINCT (violation_code, violation_precinct)) FILTER (event_time IS NOT NULL) AS violations,
           count(DISTINCT (issuer_code, issuer_precinct)) FILTER (event_time IS NOT NULL) AS issuers,
           count(DISTINCT event_time) AS minutes, min(event_time) AS first_time, max(event_time) AS last_time,
           count(*) FILTER (is_fact) AS facts, coalesce(sum(fine) FILTER (is_fact), 0)::DECIMAL(20, 2) AS fines
    FROM numbers AS n LEFT JOIN staged AS s ON s.batch_no <= n.batch_no
    GROUP BY n.batch_no
)
SELECT batch_no, 'dim_time' AS table_name, minutes AS row_count, NULL AS total_fines, first_time, last_time FROM so_far
UNION ALL SELECT batch_no, 'dim_vehicle', vehicles, NULL, NULL, NULL FROM so_far
UNION ALL SELECT batch_no, 'dim_violation', violations, NULL, NULL, NULL FROM so_far
UNION ALL SELECT batch_no, 'dim_issuer', issuers, NULL, NULL, NULL FROM so_far
UNION ALL SELECT batch_no, 'fact_tickets', facts, fines, NULL, NULL FROM so_far
