WITH cohorts AS (
    SELECT year(issued)::INTEGER AS year, month(issued)::INTEGER AS month, sum(fine)::DECIMAL(20, 2) AS billed
    FROM bills GROUP BY ALL
),
steps AS (
    SELECT year(issued)::INTEGER AS year, month(issued)::INTEGER AS month,
           greatest(date_diff('month', date_trunc('month', issued), date_trunc('month', paid_at)), 0)::INTEGER
               AS months_after,
           sum(amount)::DECIMAL(20, 2) AS received
    FROM bills JOIN ledger USING (summons_number) GROUP BY ALL
)
SELECT year, month, months_after, billed, received,
       (sum(received) OVER (PARTITION BY year, month ORDER BY months_after))::DECIMAL(20, 2) AS received_to_date,
       received_to_date::DOUBLE / nullif(billed, 0)::DOUBLE AS recovery_rate
FROM steps JOIN cohorts USING (year, month)
