SELECT violation_code,
       first(violation_description ORDER BY length(violation_description), violation_description) AS description,
       count(*) AS tickets, fine_amount, sum(fine)::DECIMAL(20, 2) AS total_fines,
       sum(fine)::DOUBLE / nullif(sum(sum(fine)) OVER (), 0)::DOUBLE AS fine_share
FROM facts GROUP BY violation_code, fine_amount
