SELECT year, month, count(*) AS fact_rows, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM all_facts GROUP BY year, month
