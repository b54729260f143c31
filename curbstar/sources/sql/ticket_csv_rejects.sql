SELECT line_id, file_name, line_no, reason, bad_column, line FROM csv_verdicts WHERE reason IS NOT NULL
