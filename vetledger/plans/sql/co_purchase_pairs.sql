, paid AS (
    SELECT id, clinic_id, txn_date, service_code, regexp_replace(txn_id, '[^0-9]', '', 'g')::BIGINT AS n
    FROM ledger WHERE amount > 0
),
nums AS (SELECT DISTINCT clinic_id, txn_date, n FROM paid),
seqs AS (
    SELECT clinic_id, txn_date, n,
        sum(s) OVER (PARTITION BY clinic_id, txn_date ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM (SELECT *, CASE WHEN n - lag(n) OVER (PARTITION BY clinic_id, txn_date ORDER BY n) > 3 THEN 1 ELSE 0 END AS s
          FROM nums)
),
per AS (
    SELECT p.clinic_id, p.txn_date, s.v, p.service_code, count(*) AS k
    FROM paid p JOIN seqs s USING (clinic_id, txn_date, n) GROUP BY ALL
)
SELECT a.clinic_id, a.service_code AS service_a, b.service_code AS service_b, sum(a.k * b.k)::BIGINT AS pair_count,
    count(*)::BIGINT AS visits
FROM per a JOIN per b ON a.clinic_id = b.clinic_id AND a.txn_date = b.txn_date AND a.v = b.v
    AND encode(a.service_code) < encode(b.service_code)
GROUP BY ALL
