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
lines AS (SELECT p.clinic_id, p.txn_date, s.v, p.service_code FROM paid p JOIN seqs s USING (clinic_id, txn_date, n)),
sizes AS (SELECT clinic_id, txn_date, v, count(*) AS size FROM lines GROUP BY ALL),
joined AS (SELECT l.*, z.size FROM lines l JOIN sizes z USING (clinic_id, txn_date, v)),
per AS (
    SELECT clinic_id, service_code, count(DISTINCT (txn_date, v)) AS visits,
        count(DISTINCT (txn_date, v)) FILTER (WHERE size <= 2) AS standalone_visits,
        sum(size) AS size_sum, count(*) AS n_lines
    FROM joined GROUP BY ALL
)
SELECT clinic_id, service_code, visits, standalone_visits,
    ((2000 * standalone_visits + visits) // (2 * visits) / 1000)::DECIMAL(6,3) AS standalone_rate,
    CASE WHEN (2000 * standalone_visits + visits) // (2 * visits) >= 500 THEN 'shoppable'
         WHEN (2000 * standalone_visits + visits) // (2 * visits) >= 250 THEN 'moderate' ELSE 'blind' END AS label,
    ((20 * size_sum + n_lines) // (2 * n_lines) / 10)::DECIMAL(10,1) AS avg_visit_size
FROM per WHERE visits >= 5
