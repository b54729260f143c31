SELECT 'dim_vehicle' AS table_name, NULL::INTEGER AS year, NULL::INTEGER AS month, count(*) AS row_count
FROM vehicles HAVING count(*) > 0
UNION ALL SELECT 'dim_violation', NULL, NULL, count(*) FROM violations HAVING count(*) > 0
UNION ALL SELECT 'dim_issuer', NULL, NULL, count(*) FROM issuers HAVING count(*) > 0
UNION ALL SELECT 'dim_time', year, NULL, count(*) FROM minutes GROUP BY year
UNION ALL SELECT 'fact_tickets', year, month, count(*) FROM facts GROUP BY year, month
