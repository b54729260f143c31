SELECT * FROM csv_tickets
