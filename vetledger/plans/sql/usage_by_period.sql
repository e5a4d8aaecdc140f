, h AS (SELECT clinic_id, max(txn_date) AS h FROM ledger GROUP BY 1),
periods AS (SELECT * FROM (VALUES ('all', NULL), ('30d', 30), ('90d', 90), ('365d', 365)) p(period, days)),
tagged AS (
    SELECT l.*, p.period FROM ledger l JOIN h USING (clinic_id) JOIN periods p
        ON p.days IS NULL OR l.txn_date > h.h - p.days::INTEGER
),
per AS (
    SELECT clinic_id, service_code, period, sum(amount)::DECIMAL(18,2) AS amount, sum(quantity)::DECIMAL(18,2) AS units,
        count(*) AS lines,
        (sum(amount * 100) FILTER (WHERE quantity > 0 AND amount > 0))::HUGEINT AS pa,
        (sum(quantity * 100) FILTER (WHERE quantity > 0 AND amount > 0))::HUGEINT AS pq
    FROM tagged GROUP BY ALL
)
SELECT clinic_id, service_code, period, amount, units, lines,
    CASE WHEN pq > 0 THEN ((200 * pa + pq) // (2 * pq) / 100) END::DECIMAL(10,2) AS avg_price
FROM per
