, hp AS (SELECT clinic_id, max(txn_date) AS hp FROM ledger WHERE amount > 0 GROUP BY 1),
p AS (
    SELECT l.clinic_id, l.service_code, l.description, l.txn_date, (l.amount * 100)::HUGEINT AS c, hp.hp
    FROM ledger l JOIN hp USING (clinic_id) WHERE l.amount > 0 AND trim(l.service_code) <> ''
),
active AS (SELECT DISTINCT clinic_id, service_code FROM p WHERE txn_date >= hp - INTERVAL 90 DAY),
recent AS (
    SELECT clinic_id, service_code, description, any_value(hp) AS hp, sum(c) AS a, count(*) AS n
    FROM p WHERE txn_date >= hp - INTERVAL 1 YEAR AND txn_date < hp GROUP BY ALL
),
snaps AS (
    SELECT clinic_id, service_code,
        sum(c) FILTER (WHERE txn_date >= hp - INTERVAL 2 YEAR AND txn_date < hp - INTERVAL 1 YEAR) AS b1,
        count(*) FILTER (WHERE txn_date >= hp - INTERVAL 2 YEAR AND txn_date < hp - INTERVAL 1 YEAR) AS m1,
        sum(c) FILTER (WHERE txn_date >= hp - INTERVAL 3 YEAR AND txn_date < hp - INTERVAL 2 YEAR) AS b2,
        count(*) FILTER (WHERE txn_date >= hp - INTERVAL 3 YEAR AND txn_date < hp - INTERVAL 2 YEAR) AS m2,
        sum(c) FILTER (WHERE txn_date >= hp - INTERVAL 4 YEAR AND txn_date < hp - INTERVAL 3 YEAR) AS b3,
        count(*) FILTER (WHERE txn_date >= hp - INTERVAL 4 YEAR AND txn_date < hp - INTERVAL 3 YEAR) AS m3,
        sum(c) FILTER (WHERE txn_date >= hp - INTERVAL 5 YEAR AND txn_date < hp - INTERVAL 4 YEAR) AS b4,
        count(*) FILTER (WHERE txn_date >= hp - INTERVAL 5 YEAR AND txn_date < hp - INTERVAL 4 YEAR) AS m4,
        sum(c) FILTER (WHERE txn_date >= hp - INTERVAL 6 YEAR AND txn_date < hp - INTERVAL 5 YEAR) AS b5,
        count(*) FILTER (WHERE txn_date >= hp - INTERVAL 6 YEAR AND txn_date < hp - INTERVAL 5 YEAR) AS m5
    FROM p GROUP BY ALL
),
walk AS (
    SELECT r.*, s.*,
        coalesce(m1 > 0 AND b1 > 0 AND 100 * abs(a * m1 - b1 * n) <= b1 * n, false) AS ok1,
        coalesce(m2 > 0 AND b2 > 0 AND 100 * abs(b1 * m2 - b2 * m1) <= b2 * m1, false) AS ok2,
        coalesce(m3 > 0 AND b3 > 0 AND 100 * abs(b2 * m3 - b3 * m2) <= b3 * m2, false) AS ok3,
        coalesce(m4 > 0 AND b4 > 0 AND 100 * abs(b3 * m4 - b4 * m3) <= b4 * m3, false) AS ok4,
        coalesce(m5 > 0 AND b5 > 0 AND 100 * abs(b4 * m5 - b5 * m4) <= b5 * m4, false) AS ok5
    FROM recent r SEMI JOIN active USING (clinic_id, service_code)
    LEFT JOIN snaps s USING (clinic_id, service_code)
)
SELECT clinic_id, service_code, description,
    (sign(a) * ((2 * 100 * abs(a) + n) // (2 * n)) / 10000)::DECIMAL(12,4) AS cur_price, n AS lines,
    (year(hp) - (CASE WHEN ok1 THEN 1 ELSE 0 END + CASE WHEN ok1 AND ok2 THEN 1 ELSE 0 END
        + CASE WHEN ok1 AND ok2 AND ok3 THEN 1 ELSE 0 END + CASE WHEN ok1 AND ok2 AND ok3 AND ok4 THEN 1 ELSE 0 END
        + CASE WHEN ok1 AND ok2 AND ok3 AND ok4 AND ok5 THEN 1 ELSE 0 END))::INTEGER AS last_raise_year
FROM walk
