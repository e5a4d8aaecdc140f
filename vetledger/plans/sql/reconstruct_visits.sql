, paid AS (
    SELECT id, clinic_id, txn_date, service_code, regexp_replace(txn_id, '[^0-9]', '', 'g')::BIGINT AS n
    FROM ledger WHERE amount > 0
),
nums AS (SELECT DISTINCT clinic_id, txn_date, n FROM paid),
starts AS (
    SELECT *, CASE WHEN n - lag(n) OVER (PARTITION BY clinic_id, txn_date ORDER BY n) > 3 THEN 1 ELSE 0 END AS s
    FROM nums
),
seqs AS (
    SELECT clinic_id, txn_date, n,
        sum(s) OVER (PARTITION BY clinic_id, txn_date ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM starts
)
SELECT p.id, p.clinic_id, p.txn_date, p.service_code, strftime(p.txn_date, '%Y-%m-%d') || '_v' || s.v::VARCHAR AS visit_key
FROM paid p JOIN seqs s USING (clinic_id, txn_date, n)
