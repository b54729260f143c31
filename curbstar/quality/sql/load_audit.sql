SELECT batch_no, sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (event_time IS NULL) AS bad_time_rows,
       count(event_time) FILTER (NOT is_fact) AS null_key_rows,
       count(*) FILTER (is_fact) AS fact_rows,
       count(*) FILTER (is_fact AND fine_amount IS NULL) AS unpriced_facts,
       count(*) FILTER (is_fact AND fine_amount = 0) AS zero_fine_facts,
       coalesce(sum(fine_amount) FILTER (is_fact), 0)::DECIMAL(20, 2) AS total_fines
FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
LEFT JOIN violation_fines ON code = violation_code
GROUP BY batch_no
