SELECT * FROM issuers
