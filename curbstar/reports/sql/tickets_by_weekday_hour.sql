WITH week AS (
    SELECT weekday, unnest(range(24))::INTEGER AS hour
    FROM unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS d(weekday)
)
SELECT weekday, hour, count(fine) AS tickets, coalesce(sum(fine), 0)::DECIMAL(20, 2) AS total_fines
FROM week LEFT JOIN facts ON dayname(clock_time) = weekday AND hour(clock_time) = hour
GROUP BY weekday, hour
