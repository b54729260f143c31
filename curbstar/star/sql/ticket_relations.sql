-- Every source of tickets: the numbered deliveries, and the raw CSV files as a delivery without a number.
raw_rows AS NOT MATERIALIZED (
    SELECT *, 0 AS batch_no FROM tickets
    UNION ALL BY NAME SELECT * FROM ticket_batches
    UNION ALL BY NAME SELECT * EXCLUDE (line_id, file_name), NULL::INTEGER AS batch_no FROM csv_tickets
),
dated_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND issue_date NOT LIKE '%0000'
             THEN try_strptime(issue_date, '%m/%d/%Y')::DATE END AS ticket_date,
        CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]')
             THEN ticket_date + try_strptime(violation_time[1:4], '%H%M')::TIME END AS event_time,
        event_time + INTERVAL 12 HOURS * CASE
            WHEN violation_time[5] IN ('P', 'p') AND hour(event_time) < 12 THEN 1
            WHEN violation_time[5] IN ('A', 'a') AND hour(event_time) = 12 THEN -1
            ELSE 0 END AS clock_time,
        year(event_time)::INTEGER AS year,
        month(event_time)::INTEGER AS month,
        event_time IS NOT NULL AND plate_id IS NOT NULL AND plate_type IS NOT NULL
            AND violation_code IS NOT NULL AND violation_precinct IS NOT NULL
            AND issuer_code IS NOT NULL AND issuer_precinct IS NOT NULL AS is_fact
    FROM raw_rows
),
deliveries AS (SELECT * FROM dated_rows WHERE batch_no IS NOT NULL),
staged AS (
    SELECT DISTINCT d.*, fine_amount, coalesce(fine_amount, 0) AS fine
    FROM deliveries AS d LEFT JOIN violation_fines ON code = violation_code
    WHERE event_time IS NOT NULL
),
all_facts AS (SELECT * FROM staged WHERE is_fact),
facts AS (SELECT * FROM all_facts WHERE batch_no = 0),
csv_facts AS (
    SELECT DISTINCT d.*, fine_amount FROM dated_rows AS d LEFT JOIN newest_prices ON code = violation_code
    WHERE batch_no IS NULL AND is_fact
),
-- What each delivery offers to each dimension.
vehicle_offers AS (
    SELECT batch_no, plate_id, plate_type, vehicle_body_type, vehicle_make, vehicle_expiration_date,
           vehicle_color, registration_state, unregistered_vehicle, vehicle_year
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_no, plate_id, plate_type
        ORDER BY event_time DESC, summons_number DESC, vehicle_body_type DESC, vehicle_make DESC,
                 vehicle_expiration_date DESC, vehicle_color DESC, registration_state DESC,
                 unregistered_vehicle DESC, vehicle_year DESC)
),
violation_offers AS (
    SELECT batch_no, violation_code, violation_precinct, violation_location, violation_description,
           violation_post_code
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_no, violation_code, violation_precinct
        ORDER BY length(violation_description) NULLS FIRST, summons_number DESC, violation_location DESC,
                 violation_description DESC, violation_post_code DESC)
),
issuer_offers AS (
    SELECT batch_no, issuer_code, issuing_agency, issuer_command, issuer_squad, issuer_precinct
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_no, issuer_code, issuer_precinct
        ORDER BY event_time DESC, summons_number DESC, issuing_agency DESC, issuer_command DESC,
                 issuer_squad DESC)
),
time_offers AS (
    SELECT DISTINCT batch_no, event_time, dayname(event_time) AS weekday,
           weekofyear(event_time)::INTEGER AS weekofyear, hour(event_time)::INTEGER AS hour,
           day(event_time)::INTEGER AS day, quarter(event_time)::INTEGER AS quarter, month, year
    FROM staged
),
vehicles AS (SELECT * EXCLUDE (batch_no) FROM vehicle_offers WHERE batch_no = 0),
violations AS (SELECT * EXCLUDE (batch_no) FROM violation_offers WHERE batch_no = 0),
issuers AS (SELECT * EXCLUDE (batch_no) FROM issuer_offers WHERE batch_no = 0),
minutes AS (SELECT * EXCLUDE (batch_no) FROM time_offers WHERE batch_no = 0),
bills AS (
    SELECT summons_number, min(event_time) AS issued, max(fine) AS fine, max(issuing_agency) AS issuing_agency
    FROM facts GROUP BY summons_number
),
ledger AS (SELECT DISTINCT * FROM fine_payments)
