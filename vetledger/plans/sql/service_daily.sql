, lines AS (
    SELECT * FROM ledger
    WHERE amount > 0 AND quantity > 0 AND lower(description) NOT LIKE '%declined%'
      AND txn_date >= DATE '2024-07-01' AND txn_date < DATE '2025-07-01'
),
per AS (
    SELECT clinic_id, service_code, txn_date AS day, sum(amount * 100)::HUGEINT AS a, sum(quantity * 100)::HUGEINT AS q,
        count(*) AS lines,
        min(amount::DECIMAL(38,10) / quantity::DECIMAL(38,10)) AS umin, max(amount::DECIMAL(38,10) / quantity::DECIMAL(38,10)) AS umax
    FROM lines GROUP BY ALL
)
SELECT clinic_id, service_code, day, ((200 * a + q) // (2 * q) / 100)::DECIMAL(10,2) AS avg_price,
    round(umin, 2)::DECIMAL(10,2) AS min_price, round(umax, 2)::DECIMAL(10,2) AS max_price,
    (q / 100)::DECIMAL(18,2) AS units, (a / 100)::DECIMAL(18,2) AS revenue, lines
FROM per
