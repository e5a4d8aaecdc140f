, priced AS (
    SELECT clinic_id, service_code, txn_date, date_trunc('month', txn_date)::DATE AS month_date,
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
    SELECT clinic_id, service_code, any_value(price) AS price, min(month_date) AS first_seen
    FROM numbered GROUP BY clinic_id, service_code, run HAVING sum(freq) >= 3
),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY first_seen DESC) AS r
                   FROM runs) WHERE r = 1
),
totals AS (
    SELECT clinic_id, service_code, price, count(*) AS n, min(year(txn_date)) AS y0, max(year(txn_date)) AS y1
    FROM priced GROUP BY ALL
),
h AS (SELECT clinic_id, max(txn_date) AS h FROM ledger GROUP BY 1),
last_paid AS (SELECT clinic_id, service_code, max(txn_date) AS last_charged_date FROM ledger WHERE amount > 0 GROUP BY ALL),
items AS (
    SELECT * FROM (
        SELECT clinic_id, trim(code) AS code, coalesce(nullif(trim(name), ''), trim(code)) AS name, trim(service_code) AS svc,
            row_number() OVER (PARTITION BY clinic_id, trim(code) ORDER BY unit_cost DESC NULLS FIRST, id) AS r
        FROM raw_items WHERE trim(code) <> '') WHERE r = 1
),
first_type AS (
    SELECT clinic_id, service_code AS svc, service_type AS category FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY id) AS r FROM std) WHERE r = 1
),
catalog AS (
    SELECT i.clinic_id, i.code, i.name, coalesce(f.category, 'other') AS category
    FROM items i LEFT JOIN first_type f ON f.clinic_id = i.clinic_id AND f.svc = i.svc
)
SELECT c.clinic_id, c.service_code, k.name AS service_name, k.category, c.price AS current_price,
    c.first_seen AS price_set_date, p.last_charged_date, t.n::BIGINT AS total_transactions,
    ((20 * t.n + (t.y1 - t.y0 + 1)) // (2 * (t.y1 - t.y0 + 1)) / 10)::DECIMAL(10,1) AS annual_volume,
    ((2 * t.n * (c.price * 100)::HUGEINT + 100 * (t.y1 - t.y0 + 1)) // (200 * (t.y1 - t.y0 + 1)))::DECIMAL(18,0)
        AS annual_revenue
FROM cur c
JOIN totals t ON t.clinic_id = c.clinic_id AND t.service_code = c.service_code AND t.price = c.price
JOIN h ON h.clinic_id = c.clinic_id
JOIN last_paid p ON p.clinic_id = c.clinic_id AND p.service_code = c.service_code
LEFT JOIN catalog k ON k.clinic_id = c.clinic_id AND k.code = c.service_code
WHERE c.price >= 1 AND t.n >= 3 AND p.last_charged_date >= h.h - INTERVAL 12 MONTH
