SELECT batch_no, year, month, count(*) AS fact_rows, count(*) FILTER (known) AS known_rows,
       count(*) FILTER (NOT known AND loaded) AS late_rows,
       count(*) FILTER (NOT known AND NOT loaded) AS fresh_rows
FROM (
    SELECT batch_no, year, month, batch_no > min(batch_no) OVER (PARTITION BY summons_number) AS known,
           batch_no > min(batch_no) OVER (PARTITION BY year, month) AS loaded
    FROM all_facts
)
WHERE batch_no > 0
GROUP BY batch_no, year, month
