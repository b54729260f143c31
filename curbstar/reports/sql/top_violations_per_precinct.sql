SELECT violation_precinct,
       (row_number() OVER (
           PARTITION BY violation_precinct ORDER BY tickets DESC, violation_code))::INTEGER AS place,
       violation_code, tickets,
       tickets / sum(tickets) OVER (PARTITION BY violation_precinct) AS precinct_share,
       precinct_share / (sum(tickets) OVER (PARTITION BY violation_code) / sum(tickets) OVER ()) AS lift
FROM (SELECT violation_precinct, violation_code, count(*) AS tickets FROM facts GROUP BY ALL)
QUALIFY place <= 5
