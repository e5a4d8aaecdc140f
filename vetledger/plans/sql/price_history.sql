, priced AS (
    SELECT clinic_id, service_code, date_trunc('month', txn_date)::DATE AS month_date,
        round(amount / greatest(quantity, 1::DECIMAL(10,2)), 2)::DECIMAL(10,2) AS price
    FROM ledger
    WHERE amount > 0 AND quantity > 0 AND service_code <> '(N/A)'
      AND lower(description) NOT LIKE '%refund%' AND lower(description) NOT LIKE '%credit%'
      AND lower(description) NOT LIKE '%discount%'
),
counts AS (SELECT clinic_id, service_code, month_date, price, count(*) AS freq FROM priced GROUP BY ALL),
mode AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, month_date ORDER BY freq DESC, price DESC) AS r
        FROM counts) WHERE r = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(price) OVER w IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS new_run
    FROM mode WINDOW w AS (PARTITION BY clinic_id, service_code ORDER BY month_date)
),
numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY clinic_id, service_code ORDER BY month_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
),
runs AS (
    SELECT clinic_id, service_code, run, any_value(price) AS price, min(month_date) AS first_seen,
        last_day(max(month_date)) AS last_seen, sum(freq) AS transaction_count
    FROM numbered GROUP BY clinic_id, service_code, run HAVING sum(freq) >= 3
)
SELECT clinic_id, service_code, price, first_seen, last_seen, transaction_count::BIGINT AS transaction_count,
    first_seen = max(first_seen) OVER (PARTITION BY clinic_id, service_code) AS is_current
FROM runs
