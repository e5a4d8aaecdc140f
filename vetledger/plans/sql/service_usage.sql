SELECT clinic_id, service_code, max(service_type) AS service_type, sum(amount)::DECIMAL(18,2) AS amount,
    sum(quantity)::DECIMAL(18,2) AS units, count(*) AS lines
FROM ledger GROUP BY 1, 2
