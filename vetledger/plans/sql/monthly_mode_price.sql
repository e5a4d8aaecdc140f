, priced AS (
    SELECT clinic_id, service_code, date_trunc('month', txn_date)::DATE AS month_date,
        round(amount / greatest(quantity, 1::DECIMAL(10,2)), 2)::DECIMAL(10,2) AS price
    FROM ledger
    WHERE amount > 0 AND quantity > 0 AND service_code <> '(N/A)'
      AND lower(description) NOT LIKE '%refund%' AND lower(description) NOT LIKE '%credit%'
      AND lower(description) NOT LIKE '%discount%'
),
counts AS (SELECT clinic_id, service_code, month_date, price, count(*) AS freq FROM priced GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, month_date ORDER BY freq DESC, price DESC) AS r,
        sum(freq) OVER (PARTITION BY clinic_id, service_code, month_date) AS lines
    FROM counts
)
SELECT clinic_id, service_code, month_date, price AS mode_price, freq, lines FROM ranked WHERE r = 1
