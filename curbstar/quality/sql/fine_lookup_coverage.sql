SELECT coalesce(violation_code, code) AS violation_code, p.fine_amount,
       count(*) FILTER (batch_no = 0) AS initial_rows, count(*) FILTER (batch_no > 0) AS batch_rows, CASE
    WHEN p.fine_amount IS NULL THEN 'unlisted'
    WHEN count(batch_no) = 0 THEN 'unused'
    WHEN p.fine_amount = 0 THEN 'zero'
    ELSE 'priced'
END AS status
FROM staged FULL JOIN violation_fines AS p ON code = violation_code
GROUP BY 1, 2
