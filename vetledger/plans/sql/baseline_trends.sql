, agg AS (
    SELECT clinic_id, date_trunc('month', txn_date)::DATE AS month_date, count(*) AS lines,
        sum(amount * 100)::HUGEINT AS cents
    FROM ledger WHERE amount > 0 GROUP BY 1, 2
),
spine AS (
    SELECT clinic_id, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM agg GROUP BY clinic_id
),
m AS (
    SELECT s.clinic_id, s.month_date, coalesce(a.lines, 0) AS lines, coalesce(a.cents, 0) AS cents
    FROM spine s LEFT JOIN agg a USING (clinic_id, month_date)
),
w AS (
    SELECT *, sum(cents) OVER r AS roll_c, sum(lines) OVER r AS roll_l,
        lag(cents, 12) OVER o AS c12, lag(lines, 12) OVER o AS l12,
        sum(cents) OVER (PARTITION BY clinic_id) AS total_c, count(*) OVER (PARTITION BY clinic_id) AS months
    FROM m
    WINDOW o AS (PARTITION BY clinic_id ORDER BY month_date),
           r AS (PARTITION BY clinic_id ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT clinic_id, month_date, (roll_c / 100)::DECIMAL(18,2) AS rolling_revenue, roll_l::BIGINT AS rolling_lines,
    CASE WHEN c12 > 0 THEN sign(cents - c12) * ((2 * 1000 * abs(cents - c12) + c12) // (2 * c12)) / 10 END::DECIMAL(10,1) AS revenue_yoy,
    CASE WHEN l12 > 0 THEN sign(lines - l12) * ((2 * 1000 * abs(lines - l12) + l12) // (2 * l12)) / 10 END::DECIMAL(10,1) AS lines_yoy,
    CASE WHEN total_c <> 0 THEN sign(cents * months * total_c) * ((2 * 1000 * abs(cents * months) + abs(total_c)) // (2 * abs(total_c))) / 1000 END::DECIMAL(10,3) AS seasonal_index
FROM w
