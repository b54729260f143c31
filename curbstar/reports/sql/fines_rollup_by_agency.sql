SELECT (3 - bit_count(grouping(i.issuing_agency, i.issuer_command, i.issuer_squad)))::INTEGER AS depth,
       i.issuing_agency, i.issuer_command, i.issuer_squad,
       count(DISTINCT (issuer_code, issuer_precinct)) AS officers,
       count(*) AS tickets, sum(fine)::DECIMAL(20, 2) AS total_fines
FROM facts JOIN issuers AS i USING (issuer_code, issuer_precinct)
GROUP BY ROLLUP (i.issuing_agency, i.issuer_command, i.issuer_squad)
HAVING count(*) > 0
