SELECT (2 - grouping(violation_precinct) - grouping(month))::INTEGER AS depth, violation_precinct, year, month,
       count(DISTINCT (plate_id, plate_type)) AS vehicles
FROM staged
WHERE plate_id IS NOT NULL AND plate_type IS NOT NULL AND violation_precinct IS NOT NULL
GROUP BY GROUPING SETS ((), (violation_precinct), (violation_precinct, year, month))
HAVING count(*) > 0
