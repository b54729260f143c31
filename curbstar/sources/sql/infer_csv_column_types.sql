WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value
    FROM csv_records WHERE len(fields) = width AND line <> header
)
SELECT h.file_name, field_no, clean_name, count(value) AS filled, CASE
    WHEN filled = 0 OR NOT bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'string'
    WHEN bool_or(contains(value, '.')) OR count(TRY_CAST(value AS BIGINT)) < filled THEN 'double'
    WHEN count(TRY_CAST(value AS INTEGER)) < filled THEN 'bigint'
    ELSE 'int'
END AS inferred_type
FROM csv_headers AS h LEFT JOIN cells AS c ON c.file_name = h.file_name AND position = field_no
GROUP BY h.file_name, field_no, clean_name
