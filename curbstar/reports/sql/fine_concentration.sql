WITH banded AS (
    SELECT sum(fine) AS amount,
           1 + (row_number() OVER (ORDER BY sum(fine) DESC) - 1) * 100 // count(*) OVER () AS band
    FROM facts GROUP BY plate_id, plate_type
)
SELECT band::INTEGER AS band, count(*) AS vehicles, sum(amount)::DECIMAL(20, 2) AS total_fines,
       min(amount)::DECIMAL(20, 2) AS min_fines,
       (sum(sum(amount)) OVER (ORDER BY band))::DOUBLE
           / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS cumulative_share
FROM banded GROUP BY band
