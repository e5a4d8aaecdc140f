, changed AS (
    SELECT clinic_id, service_code, (min(implemented_at) AT TIME ZONE 'UTC')::DATE AS start
    FROM pricing_state
    WHERE kind = 'recommendation' AND status = 'implemented' AND service_code IS NOT NULL
      AND implemented_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
),
sold AS (
    SELECT clinic_id, service_code, txn_date AS day, sum(amount) AS amount FROM ledger WHERE amount > 0 GROUP BY ALL
),
baseline AS (
    SELECT c.clinic_id, c.service_code, c.start, coalesce(sum(amount), 0) AS before
    FROM changed c LEFT JOIN sold s ON s.clinic_id = c.clinic_id AND s.service_code = c.service_code AND s.day >= c.start - 90 AND s.day < c.start
    GROUP BY ALL
),
days AS (
    SELECT clinic_id, service_code, before, unnest(generate_series(start::TIMESTAMP, TIMESTAMP '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM baseline
),
months AS (
    SELECT d.clinic_id, date_trunc('month', d.day)::DATE AS month, count(DISTINCT d.service_code) AS services,
        ((2 * sum((before * 100)::HUGEINT) + 90) // 180 / 100)::DECIMAL(18,2) AS baseline_revenue,
        coalesce(sum(s.amount), 0)::DECIMAL(18,2) AS actual_revenue
    FROM days d LEFT JOIN sold s ON s.clinic_id = d.clinic_id AND s.service_code = d.service_code AND s.day = d.day
    GROUP BY ALL
)
SELECT *, actual_revenue - baseline_revenue AS captured_uplift FROM months
