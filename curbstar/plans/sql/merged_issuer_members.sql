SELECT issuer_code, first(issuing_agency ORDER BY batch_no) AS issuing_agency,
       last(issuer_command ORDER BY batch_no) AS issuer_command,
       last(issuer_squad ORDER BY batch_no) AS issuer_squad, issuer_precinct, min(batch_no) AS first_batch
FROM issuer_offers
GROUP BY issuer_code, issuer_precinct
