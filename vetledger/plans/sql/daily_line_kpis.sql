, per_day AS (
    SELECT clinic_id, txn_date AS day, sum(amount * 100)::HUGEINT AS cents, count(*) AS lines,
        count(DISTINCT service_code) AS services
    FROM ledger GROUP BY 1, 2
)
SELECT clinic_id, day, (cents / 100)::DECIMAL(18,2) AS revenue, lines,
    (sign(cents) * ((2 * abs(cents) + lines) // (2 * lines)) / 100)::DECIMAL(18,2) AS mean_line, services
FROM per_day
