SELECT year, quarter(event_time)::INTEGER AS quarter, month, dayname(event_time) AS weekday,
       count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
FROM facts GROUP BY 1, 2, 3, 4
