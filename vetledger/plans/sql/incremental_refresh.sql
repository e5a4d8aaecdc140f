, marks AS (
    SELECT clinic_id, max(ended_at) AS mark FROM load_runs WHERE status = 'success' GROUP BY clinic_id
),
touched AS (
    SELECT DISTINCT s.clinic_id, s.service_code, s.txn_date
    FROM std s JOIN landed r ON r.clinic_id = s.clinic_id AND r.id = s.id LEFT JOIN marks m ON m.clinic_id = s.clinic_id
    WHERE mark IS NULL OR r.created_at > mark
),
per AS (
    SELECT clinic_id, service_code, txn_date AS day, sum((amount * 100)::HUGEINT) AS a, sum((quantity * 100)::HUGEINT) AS q,
        count(*) AS lines, min(amount::DECIMAL(38,10) / quantity::DECIMAL(38,10)) AS low,
        max(amount::DECIMAL(38,10) / quantity::DECIMAL(38,10)) AS high
    FROM ledger SEMI JOIN touched USING (clinic_id, service_code, txn_date)
    WHERE amount > 0 AND quantity > 0 AND lower(description) NOT LIKE '%declined%'
    GROUP BY ALL
)
SELECT clinic_id, service_code, day, ((200 * a + q) // (2 * q) / 100)::DECIMAL(10,2) AS avg_price,
    round(low, 2)::DECIMAL(10,2) AS min_price, round(high, 2)::DECIMAL(10,2) AS max_price,
    (q / 100)::DECIMAL(18,2) AS units, (a / 100)::DECIMAL(18,2) AS revenue, lines
FROM per
