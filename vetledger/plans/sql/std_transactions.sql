SELECT clinic_id, id, txn_date, txn_id, line_num, service_code, description, quantity, amount, service_type FROM std
