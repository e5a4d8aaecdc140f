, live AS (
    SELECT * FROM live_prices
    QUALIFY row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
),
lines AS (
    SELECT p.id, sum((l.amount * 100)::HUGEINT) AS a, sum((l.quantity * 100)::HUGEINT) AS q, count(*) AS n
    FROM live p JOIN ledger l ON l.clinic_id = p.clinic_id AND l.service_code = p.service_code
        AND (p.updated_at IS NULL OR l.txn_date >= (p.updated_at AT TIME ZONE 'UTC')::DATE)
    WHERE l.amount > 0 AND l.quantity > 0
    GROUP BY p.id
),
figures AS (
    SELECT p.*, coalesce(a, 0) AS a, coalesce(q, 0) AS q, coalesce(n, 0) AS n,
        (price * 100)::HUGEINT * coalesce(q, 0) - 100 * coalesce(a, 0) AS gap
    FROM live p LEFT JOIN lines USING (id)
    WHERE price > 0
)
SELECT clinic_id, service_code, price, (updated_at AT TIME ZONE 'UTC')::DATE AS price_changed, n::BIGINT AS sales_since,
    (q / 100)::DECIMAL(18,2) AS units,
    CASE WHEN q > 0 THEN ((200 * a + q) // (2 * q) / 100)::DECIMAL(18,2) END AS billed_price,
    (sign(gap) * ((abs(gap) + 50) // 100) / 100)::DECIMAL(18,2) AS revenue_gap
FROM figures
