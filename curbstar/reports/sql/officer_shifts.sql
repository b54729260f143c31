WITH gaps AS (
    SELECT *, clock_time - lag(clock_time) OVER (
        PARTITION BY issuer_code, issuer_precinct ORDER BY clock_time) > INTERVAL 120 MINUTES AS opens
    FROM facts
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY issuer_code, issuer_precinct ORDER BY clock_time) AS shift
    FROM gaps
)
SELECT issuer_code, issuer_precinct, min(clock_time) AS shift_start, max(clock_time) AS shift_end,
       count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM numbered GROUP BY issuer_code, issuer_precinct, shift
