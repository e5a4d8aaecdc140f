SELECT id, clinic_id, record_num, service_type, code, description, amount, quantity, service_date, created_at FROM landed
