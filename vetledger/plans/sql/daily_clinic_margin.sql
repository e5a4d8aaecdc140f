-- uses: std_service_catalog
, sales AS (
    SELECT l.clinic_id, txn_date AS day, sum(amount)::DECIMAL(18,2) AS revenue,
        sum((quantity * 100)::HUGEINT * coalesce((cost * 100)::HUGEINT, 0)) AS c
    FROM ledger l LEFT JOIN std_service_catalog k ON k.clinic_id = l.clinic_id AND k.code = l.service_code
    WHERE amount > 0 GROUP BY ALL
),
staff AS (
    SELECT clinic_id, shift_date AS day, coalesce(sum(cost), 0) AS staff_cost, coalesce(sum(hours_worked), 0) AS staff_hours
    FROM staff_shifts GROUP BY ALL
),
days AS (
    SELECT clinic_id, day, coalesce(revenue, 0) AS revenue, (sign(coalesce(c, 0)) * ((abs(coalesce(c, 0)) + 50) // 100) / 100)::DECIMAL(18,2) AS cogs,
        coalesce(staff_cost, 0)::DECIMAL(18,2) AS staff_cost, coalesce(staff_hours, 0)::DECIMAL(18,2) AS staff_hours
    FROM sales FULL JOIN staff USING (clinic_id, day)
)
SELECT *, revenue - cogs AS gross_margin, revenue - cogs - staff_cost AS operating_margin
FROM days
