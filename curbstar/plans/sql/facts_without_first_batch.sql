WITH withdrawn AS (SELECT min(batch_no) AS batch_no FROM ticket_batches),
v AS (
    SELECT * FROM vehicle_offers ANTI JOIN withdrawn USING (batch_no)
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY plate_id, plate_type)
),
o AS (
    SELECT * FROM violation_offers ANTI JOIN withdrawn USING (batch_no)
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY violation_code, violation_precinct)
),
i AS (
    SELECT issuer_code, issuer_precinct, first(issuing_agency ORDER BY batch_no) AS issuing_agency,
           last(issuer_command ORDER BY batch_no) AS issuer_command, last(issuer_squad ORDER BY batch_no) AS issuer_squad
    FROM issuer_offers ANTI JOIN withdrawn USING (batch_no)
    GROUP BY issuer_code, issuer_precinct
)
SELECT summons_number, fine_amount, event_time, plate_id, plate_type, v.vehicle_body_type, v.vehicle_make,
       v.vehicle_expiration_date, v.vehicle_color, v.registration_state, v.unregistered_vehicle, v.vehicle_year,
       violation_code, violation_precinct, o.violation_location, o.violation_description, o.violation_post_code,
       issuer_code, i.issuing_agency, i.issuer_command, i.issuer_squad, issuer_precinct
FROM all_facts ANTI JOIN withdrawn USING (batch_no)
JOIN v USING (plate_id, plate_type)
JOIN o USING (violation_code, violation_precinct)
JOIN i USING (issuer_code, issuer_precinct)
