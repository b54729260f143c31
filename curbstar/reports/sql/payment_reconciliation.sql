WITH charges AS (SELECT summons_number, max(fine_amount) AS fine_amount FROM all_facts GROUP BY ALL),
receipts AS (SELECT summons_number, count(*) AS entries, sum(amount) AS net FROM ledger GROUP BY ALL)
SELECT summons_number, fine_amount, coalesce(entries, 0) AS payments, coalesce(net, 0)::DECIMAL(20, 2) AS paid,
    CASE
        WHEN charges.summons_number IS NULL THEN 'no_ticket'
        WHEN fine_amount IS NULL THEN 'unpriced'
        WHEN paid = fine_amount THEN 'settled'
        WHEN paid <= 0 THEN 'unpaid'
        WHEN paid < fine_amount THEN 'underpaid'
        ELSE 'overpaid'
    END AS status
FROM charges FULL JOIN receipts USING (summons_number)
