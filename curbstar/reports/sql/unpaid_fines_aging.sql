WITH due AS (
    SELECT summons_number, DATE '2023-10-01' - min(ticket_date) AS age, max(fine) AS fine
    FROM all_facts GROUP BY summons_number
),
paid AS (
    SELECT summons_number, greatest(sum(amount), 0) AS paid
    FROM ledger WHERE paid_at < TIMESTAMP '2023-10-01' GROUP BY summons_number
)
SELECT CASE WHEN age <= 30 THEN '1-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_band,
       count(*) AS open_bills, sum(fine)::DECIMAL(20, 2) AS billed,
       sum(fine - coalesce(paid, 0))::DECIMAL(20, 2) AS balance
FROM due LEFT JOIN paid USING (summons_number)
WHERE age > 0 AND fine > coalesce(paid, 0)
GROUP BY age_band
