, priced AS (
    SELECT clinic_id, service_code, txn_date,
        round(amount / greatest(quantity, 1::DECIMAL(10,2)), 2)::DECIMAL(10,2) AS price
    FROM ledger
    WHERE amount > 0 AND quantity > 0 AND service_code <> '(N/A)'
      AND lower(description) NOT LIKE '%refund%' AND lower(description) NOT LIKE '%credit%'
      AND lower(description) NOT LIKE '%discount%'
),
totals AS (
    SELECT clinic_id, service_code, price, count(*) AS n, min(year(txn_date)) AS y0, max(year(txn_date)) AS y1
    FROM priced GROUP BY ALL
),
mode AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY n DESC, price DESC) AS r
                   FROM totals) WHERE r = 1
),
dates AS (
    SELECT p.clinic_id, p.service_code, max(p.txn_date) FILTER (WHERE p.price <> m.price) AS last_other,
        min(p.txn_date) AS first_sale
    FROM priced p JOIN mode m USING (clinic_id, service_code) GROUP BY ALL
)
SELECT m.clinic_id, m.service_code, m.price AS current_price,
    coalesce(d.last_other + INTERVAL 1 DAY, d.first_sale)::DATE AS price_set_date, m.n AS total_transactions,
    ((20 * m.n + (m.y1 - m.y0 + 1)) // (2 * (m.y1 - m.y0 + 1)) / 10)::DECIMAL(10,1) AS annual_volume,
    ((2 * m.n * (m.price * 100)::HUGEINT + 100 * (m.y1 - m.y0 + 1)) // (200 * (m.y1 - m.y0 + 1)))::DECIMAL(18,0) AS annual_revenue
FROM mode m JOIN dates d USING (clinic_id, service_code)
WHERE m.price >= 1 AND m.n >= 3
