SELECT fine AS fine_amount, list(first_paid - issued::DATE) AS waits
FROM bills
JOIN (SELECT summons_number, min(paid_at)::DATE AS first_paid FROM ledger WHERE amount > 0 GROUP BY ALL)
    USING (summons_number)
WHERE first_paid >= issued::DATE
GROUP BY fine
