SELECT file_name, field_no, raw_name, clean_name,
       clean_name IN (SELECT column_name FROM ticket_columns) AS is_known
FROM csv_headers
