SELECT year, month,
       (row_number() OVER (
           PARTITION BY year, month ORDER BY sum(fine) DESC, issuer_code, issuer_precinct))::INTEGER AS place,
       issuer_code, issuer_precinct, count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines,
       sum(fine)::DOUBLE / nullif(sum(sum(fine)) OVER (PARTITION BY year, month), 0)::DOUBLE AS month_share
FROM facts
GROUP BY year, month, issuer_code, issuer_precinct
QUALIFY place <= 10
