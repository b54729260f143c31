SELECT file_name, code, fine_amount, records FROM price_lists
