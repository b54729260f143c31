-- The facts and members of a star after all corrections and the newest prices, under the names that reports use.
facts AS (
    SELECT f.* REPLACE (coalesce(p.fine_amount, f.fine_amount, 0) AS fine)
    FROM all_facts AS f LEFT JOIN newest_prices AS p ON code = violation_code
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY summons_number)
),
all_facts AS (SELECT * FROM facts),
vehicles AS (SELECT * FROM vehicle_offers QUALIFY batch_no = max(batch_no) OVER (PARTITION BY plate_id, plate_type)),
issuers AS (
    SELECT issuer_code, issuer_precinct, first(issuing_agency ORDER BY batch_no) AS issuing_agency,
           last(issuer_command ORDER BY batch_no) AS issuer_command, last(issuer_squad ORDER BY batch_no) AS issuer_squad
    FROM issuer_offers GROUP BY issuer_code, issuer_precinct
),
minutes AS (SELECT DISTINCT * EXCLUDE (batch_no) FROM time_offers)
