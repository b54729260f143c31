SELECT year, month, count(*) AS fact_rows,
       count(*) FILTER (new_fine IS DISTINCT FROM old_fine) AS changed_rows,
       count(new_fine) FILTER (old_fine IS NULL) AS newly_priced_rows,
       coalesce(sum(old_fine), 0)::DECIMAL(20, 2) AS old_total,
       coalesce(sum(new_fine), 0)::DECIMAL(20, 2) AS new_total
FROM (
    SELECT year, month, f.fine_amount AS old_fine, coalesce(p.fine_amount, f.fine_amount) AS new_fine
    FROM facts AS f LEFT JOIN newest_prices AS p ON code = violation_code
)
GROUP BY year, month
