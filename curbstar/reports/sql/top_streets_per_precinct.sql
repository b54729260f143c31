SELECT violation_precinct,
       (row_number() OVER (PARTITION BY violation_precinct ORDER BY count(*) DESC, street))::INTEGER AS place,
       street, count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM (SELECT *, regexp_replace(trim(upper(street_name), ' '), ' +', ' ', 'g') AS street FROM facts)
WHERE street <> ''
GROUP BY violation_precinct, street
QUALIFY place <= 10
