, agg AS (
    SELECT clinic_id, date_trunc('month', txn_date)::DATE AS month_date, count(*) AS lines,
        sum(amount * 100)::HUGEINT AS cents, count(DISTINCT txn_date) AS sale_days,
        count(DISTINCT service_code) AS services
    FROM ledger WHERE amount > 0 GROUP BY 1, 2
),
spine AS (
    SELECT clinic_id, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM agg GROUP BY clinic_id
)
SELECT s.clinic_id, s.month_date, coalesce(a.lines, 0) AS lines, (coalesce(a.cents, 0) / 100)::DECIMAL(18,2) AS revenue,
    coalesce(a.sale_days, 0)::INTEGER AS sale_days, coalesce(a.services, 0)::INTEGER AS services,
    CASE WHEN coalesce(a.sale_days, 0) > 0
         THEN ((20 * a.lines + a.sale_days) // (2 * a.sale_days) / 10) ELSE 0 END::DECIMAL(10,1) AS lines_per_day,
    CASE WHEN coalesce(a.sale_days, 0) > 0
         THEN (sign(a.cents) * ((2 * abs(a.cents) + a.sale_days) // (2 * a.sale_days)) / 100) ELSE 0 END::DECIMAL(18,2)
         AS revenue_per_day
FROM spine s LEFT JOIN agg a USING (clinic_id, month_date)
