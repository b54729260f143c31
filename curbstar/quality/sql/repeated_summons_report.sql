WITH versions AS (SELECT * FROM tickets UNION SELECT * EXCLUDE (batch_no) FROM ticket_batches),
cells AS (
    SELECT DISTINCT * FROM (SELECT summons_number AS number, COLUMNS(*)::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (number))))
),
changes AS (
    SELECT number AS summons_number, string_agg(column_name, ',' ORDER BY column_no) AS changed_columns
    FROM (SELECT number, column_name FROM cells GROUP BY ALL HAVING count(*) > 1)
    JOIN ticket_columns USING (column_name)
    GROUP BY number
),
arrivals AS (
    SELECT summons_number, count(*) AS row_count, count(DISTINCT batch_no) AS deliveries,
           min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM deliveries GROUP BY summons_number HAVING count(*) > 1
)
SELECT summons_number, row_count, versions, deliveries, first_batch, last_batch,
       coalesce(changed_columns, '') AS changed_columns
FROM arrivals
JOIN (SELECT summons_number, count(*) AS versions FROM versions GROUP BY ALL) USING (summons_number)
LEFT JOIN changes USING (summons_number)
