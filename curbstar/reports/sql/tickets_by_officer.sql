SELECT issuer_code, issuer_precinct, i.issuing_agency, i.issuer_command, i.issuer_squad,
       count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines, count(DISTINCT ticket_date) AS active_days,
       min(event_time) AS first_time, max(event_time) AS last_time,
       rank() OVER (ORDER BY count(*) DESC) AS ticket_rank
FROM facts JOIN issuers AS i USING (issuer_code, issuer_precinct)
GROUP BY 1, 2, 3, 4, 5
