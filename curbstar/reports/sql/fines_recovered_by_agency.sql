SELECT issuing_agency, count(*) AS bills, sum(fine)::DECIMAL(20, 2) AS billed,
       sum(least(greatest(coalesce(paid, 0), 0), fine))::DECIMAL(20, 2) AS recovered,
       (billed - recovered)::DECIMAL(20, 2) AS outstanding,
       recovered::DOUBLE / nullif(billed, 0)::DOUBLE AS recovery_rate
FROM bills
LEFT JOIN (SELECT summons_number, sum(amount) AS paid FROM ledger GROUP BY ALL) USING (summons_number)
GROUP BY issuing_agency
