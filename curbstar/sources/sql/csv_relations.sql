-- The columns of a ticket, in table order.
ticket_columns AS (
    SELECT column_name, column_type, row_number() OVER () AS column_no FROM (DESCRIBE tickets)
),
csv_lines AS (
    SELECT *, [
        CASE WHEN field LIKE '"%'
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
    FROM ticket_lines
),
csv_headers AS (
    SELECT *, translate(
        regexp_replace(
            regexp_replace(
                regexp_replace(raw_name, '[?\x{FEFF}]', '', 'g'), '^[ \t\x{A0}]+|[ \t\x{A0}]+$', '', 'g'),
            '[ \t\x{A0}]+', '_', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean_name
    FROM (
        SELECT file_name, line AS header, len(fields) AS width,
               generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS raw_name
        FROM csv_lines WHERE line_no = 1
    )
),
csv_records AS (
    SELECT * FROM csv_lines LEFT JOIN (SELECT DISTINCT file_name, header, width FROM csv_headers) USING (file_name)
    WHERE line_no <> 1 AND line <> ''
),
-- The non-empty ticket fields of the records that have as many fields as their header.
csv_cells AS (
    SELECT line_id, column_name, column_no, fields[field_no] AS value,
           column_type = 'VARCHAR' OR regexp_full_match(value, '[+-]?[0-9]+') AND CASE column_type
               WHEN 'INTEGER' THEN TRY_CAST(value AS INTEGER) ELSE TRY_CAST(value AS BIGINT)
           END IS NOT NULL AS fits
    FROM csv_records
    JOIN (SELECT file_name, clean_name, min(field_no) AS field_no FROM csv_headers GROUP BY ALL) USING (file_name)
    JOIN ticket_columns ON column_name = clean_name
    WHERE len(fields) = width AND fields[field_no] <> ''
),
csv_verdicts AS (
    SELECT line_id, file_name, line_no, line, cell, bad_column, CASE
        WHEN width IS NULL THEN 'no_header'
        WHEN width <> len(fields) THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_number'
        WHEN cell['summons_number'] IS NULL THEN 'no_summons'
    END AS reason
    FROM csv_records LEFT JOIN (
        SELECT line_id, map_from_entries(list((column_name, value))) AS cell,
               arg_min(column_name, column_no) FILTER (NOT fits) AS bad_column
        FROM csv_cells GROUP BY line_id
    ) USING (line_id)
),
csv_tickets AS (
    SELECT
        line_id,
        file_name,
        TRY_CAST(cell['summons_number'] AS BIGINT) AS summons_number,
        cell['plate_id'] AS plate_id,
        cell['registration_state'] AS registration_state,
        cell['plate_type'] AS plate_type,
        cell['issue_date'] AS issue_date,
        TRY_CAST(cell['violation_code'] AS BIGINT) AS violation_code,
        cell['vehicle_body_type'] AS vehicle_body_type,
        cell['vehicle_make'] AS vehicle_make,
        cell['issuing_agency'] AS issuing_agency,
        TRY_CAST(cell['street_code1'] AS INTEGER) AS street_code1,
        TRY_CAST(cell['street_code2'] AS INTEGER) AS street_code2,
        TRY_CAST(cell['street_code3'] AS INTEGER) AS street_code3,
        cell['vehicle_expiration_date'] AS vehicle_expiration_date,
        TRY_CAST(cell['violation_location'] AS INTEGER) AS violation_location,
        TRY_CAST(cell['violation_precinct'] AS INTEGER) AS violation_precinct,
        TRY_CAST(cell['issuer_precinct'] AS INTEGER) AS issuer_precinct,
        TRY_CAST(cell['issuer_code'] AS BIGINT) AS issuer_code,
        cell['issuer_command'] AS issuer_command,
        cell['issuer_squad'] AS issuer_squad,
        cell['violation_time'] AS violation_time,
        cell['time_first_observed'] AS time_first_observed,
        cell['violation_county'] AS violation_county,
        cell['violation_in_front_of_or_opposite'] AS violation_in_front_of_or_opposite,
        cell['house_number'] AS house_number,
        cell['street_name'] AS street_name,
        cell['intersecting_street'] AS intersecting_street,
        cell['date_first_observed'] AS date_first_observed,
        TRY_CAST(cell['law_section'] AS INTEGER) AS law_section,
        cell['sub_division'] AS sub_division,
        cell['violation_legal_code'] AS violation_legal_code,
        cell['days_parking_in_effect'] AS days_parking_in_effect,
        cell['from_hours_in_effect'] AS from_hours_in_effect,
        cell['to_hours_in_effect'] AS to_hours_in_effect,
        cell['vehicle_color'] AS vehicle_color,
        TRY_CAST(cell['unregistered_vehicle'] AS INTEGER) AS unregistered_vehicle,
        TRY_CAST(cell['vehicle_year'] AS INTEGER) AS vehicle_year,
        cell['meter_number'] AS meter_number,
        TRY_CAST(cell['feet_from_curb'] AS INTEGER) AS feet_from_curb,
        cell['violation_post_code'] AS violation_post_code,
        cell['violation_description'] AS violation_description,
        cell['no_standing_or_stopping_violation'] AS no_standing_or_stopping_violation,
        cell['hydrant_violation'] AS hydrant_violation,
        cell['double_parking_violation'] AS double_parking_violation
    FROM csv_verdicts WHERE reason IS NULL
),
price_lists AS (
    SELECT file_name, TRY_CAST(fields[1] AS BIGINT) AS code,
           arg_max(TRY_CAST(fields[2] AS DECIMAL(10, 2)), line_no) AS fine_amount, count(*) AS records
    FROM (
        SELECT file_name, generate_subscripts(lines, 1) AS line_no,
               unnest([[trim(field, ' ') FOR field IN string_split(line, ',')] FOR line IN lines]) AS fields
        FROM (SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM fine_files)
    )
    WHERE line_no > 1 AND len(fields) = 2 AND regexp_full_match(fields[1], '[0-9]{1,18}')
      AND regexp_full_match(fields[2], '[0-9]{1,8}(\.[0-9]{1,2})?')
    GROUP BY ALL
),
newest_prices AS (
    SELECT code, fine_amount FROM price_lists WHERE file_name = (SELECT max(file_name) FROM fine_files)
)
