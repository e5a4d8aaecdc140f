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
numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY clinic_id, service_code ORDER BY month_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (SELECT *, CASE WHEN lag(price) OVER (PARTITION BY clinic_id, service_code ORDER BY month_date)
                         IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS new_run FROM mode)
),
runs AS (
    SELECT clinic_id, service_code, any_value(price) AS price, min(month_date) AS first_seen,
        last_day(max(month_date)) AS last_seen
    FROM numbered GROUP BY clinic_id, service_code, run HAVING sum(freq) >= 3
),
ev AS (
    SELECT clinic_id, service_code, prev_price AS price_before, price AS price_after,
        greatest(prev_first, first_seen - INTERVAL 30 DAY)::DATE AS before_start, first_seen AS change_date,
        least(last_seen + INTERVAL 1 DAY, first_seen + INTERVAL 30 DAY)::DATE AS after_end
    FROM (SELECT *, lag(price) OVER w AS prev_price, lag(first_seen) OVER w AS prev_first
          FROM runs WINDOW w AS (PARTITION BY clinic_id, service_code ORDER BY first_seen))
    WHERE prev_price IS NOT NULL AND prev_price <> price AND prev_price > 0
)
SELECT clinic_id, service_code, price_before, price_after, before_start, change_date, after_end FROM (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, price_before, price_after ORDER BY change_date DESC) AS r
    FROM ev) WHERE r = 1
