WITH offers AS (
    SELECT batch_no, 'vehicle' AS dimension, [plate_id, plate_type] AS key FROM vehicle_offers
    UNION ALL SELECT batch_no, 'violation', [violation_code, violation_precinct]::VARCHAR[] FROM violation_offers
    UNION ALL SELECT batch_no, 'issuer', [issuer_code, issuer_precinct]::VARCHAR[] FROM issuer_offers
    UNION ALL SELECT batch_no, 'time', [event_time::VARCHAR] FROM time_offers
),
merges AS (
    SELECT batch_no, unnest(['vehicle', 'violation', 'issuer', 'time']) AS dimension
    FROM (SELECT DISTINCT batch_no FROM ticket_batches)
),
keys AS (
    SELECT m.batch_no, m.dimension, bool_or(o.batch_no = m.batch_no) AS offered,
           bool_or(o.batch_no < m.batch_no) AS known
    FROM merges AS m LEFT JOIN offers AS o ON o.dimension = m.dimension AND o.batch_no <= m.batch_no
    GROUP BY m.batch_no, m.dimension, key
)
SELECT batch_no, dimension, count(*) FILTER (offered AND known) AS matched_keys,
       count(*) FILTER (NOT known) AS new_keys, count(*) FILTER (NOT offered) AS absent_keys,
       count(known) AS total_keys
FROM keys GROUP BY batch_no, dimension
