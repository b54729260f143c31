WITH versions AS (SELECT DISTINCT * EXCLUDE (batch_no), batch_no > 0 AS replaced FROM all_facts)
SELECT year, month, replaced, count(*) AS fact_rows, count(DISTINCT summons_number) AS summons_count,
       sum(fine)::DECIMAL(20, 2) AS total_fines
FROM versions
GROUP BY year, month, replaced
QUALIFY replaced = max(replaced) OVER (PARTITION BY year, month)
