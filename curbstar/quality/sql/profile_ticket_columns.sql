WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, ((SELECT count(*) FROM tickets) - coalesce(sum(n), 0))::BIGINT AS null_count,
       coalesce(sum(n), 0)::BIGINT AS filled_count, count(value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM ticket_columns LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
