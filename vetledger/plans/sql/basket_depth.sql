, paid AS (
    SELECT clinic_id, txn_date, service_code, regexp_replace(txn_id, '[^0-9]', '', 'g')::BIGINT AS n
    FROM ledger WHERE amount > 0
),
nums AS (SELECT DISTINCT clinic_id, txn_date, n FROM paid),
seqs AS (
    SELECT clinic_id, txn_date, n,
        sum(s) OVER (PARTITION BY clinic_id, txn_date ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM (SELECT *, CASE WHEN n - lag(n) OVER (PARTITION BY clinic_id, txn_date ORDER BY n) > 3 THEN 1 ELSE 0 END AS s
          FROM nums)
),
vs AS (SELECT DISTINCT p.clinic_id, p.txn_date, s.v, p.service_code FROM paid p JOIN seqs s USING (clinic_id, txn_date, n)),
items AS (SELECT clinic_id, txn_date, v, count(*) AS items FROM vs GROUP BY ALL),
per AS (
    SELECT vs.clinic_id, vs.service_code, sum(items) AS s, count(*) AS k
    FROM vs JOIN items USING (clinic_id, txn_date, v) GROUP BY ALL
)
SELECT clinic_id, service_code, ((20 * s + k) // (2 * k) / 10)::DECIMAL(10,1) AS avg_items,
    ((20 * (s - k) + k) // (2 * k) / 10)::DECIMAL(10,1) AS co_purchase_rate,
    ((200 * s + k) // (2 * k) / 100)::DECIMAL(10,2) AS downstream_multiplier
FROM per
