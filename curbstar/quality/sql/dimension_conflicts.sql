WITH attributes AS (
    SELECT 'vehicle' AS dimension, unnest([
        'vehicle_body_type', 'vehicle_make', 'vehicle_expiration_date', 'vehicle_color',
        'registration_state', 'unregistered_vehicle', 'vehicle_year']) AS attribute
    UNION ALL SELECT 'violation', unnest(['violation_location', 'violation_description', 'violation_post_code'])
    UNION ALL SELECT 'issuer', unnest(['issuing_agency', 'issuer_command', 'issuer_squad'])
),
cells AS (
    SELECT * FROM (
        SELECT MAP {
            'vehicle': [plate_id, plate_type],
            'violation': [violation_code, violation_precinct]::VARCHAR[],
            'issuer': [issuer_code, issuer_precinct]::VARCHAR[]
        } AS keys, COLUMNS(*)::VARCHAR
        FROM staged WHERE staged.batch_no = 0
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (keys))))
),
per_member AS (
    SELECT attribute, count(DISTINCT value) AS n
    FROM cells JOIN attributes USING (attribute) GROUP BY attribute, keys[dimension]
)
SELECT dimension, attribute, count(n) AS members, count(*) FILTER (n > 1) AS conflicting_members,
       count(*) FILTER (n = 0) AS empty_members, coalesce(max(n), 0) AS max_values
FROM attributes LEFT JOIN per_member USING (attribute)
GROUP BY dimension, attribute
