, running AS (SELECT id, clinic_id, service_code, start_date FROM price_tests WHERE status = 'running'),
baskets AS (
    SELECT clinic_id, txn_date, txn_id, count(DISTINCT service_code) AS size
    FROM ledger GROUP BY clinic_id, txn_date, txn_id
),
sized AS (
    SELECT r.id, r.clinic_id, r.service_code, b.txn_date < r.start_date AS before, b.size
    FROM running r
    JOIN (SELECT DISTINCT clinic_id, txn_date, txn_id, service_code FROM ledger) h
        ON h.clinic_id = r.clinic_id AND h.service_code = r.service_code AND h.txn_date >= r.start_date - 30
    JOIN baskets b ON b.clinic_id = h.clinic_id AND b.txn_date = h.txn_date AND b.txn_id = h.txn_id
),
sums AS (
    SELECT r.id, r.clinic_id, r.service_code,
        coalesce(sum(s.size) FILTER (WHERE s.before), 0)::HUGEINT AS sb, count(s.size) FILTER (WHERE s.before) AS kb,
        coalesce(sum(s.size) FILTER (WHERE NOT s.before), 0)::HUGEINT AS sa,
        count(s.size) FILTER (WHERE NOT s.before) AS ka
    FROM running r LEFT JOIN sized s ON s.id = r.id AND s.clinic_id = r.clinic_id AND s.service_code = r.service_code
    GROUP BY r.id, r.clinic_id, r.service_code
),
m AS (
    SELECT id, clinic_id, service_code,
        CASE WHEN kb = 0 THEN 1 ELSE sb END::HUGEINT AS sb, CASE WHEN kb = 0 THEN 1 ELSE kb END::HUGEINT AS kb,
        CASE WHEN ka = 0 THEN 1 ELSE sa END::HUGEINT AS sa, CASE WHEN ka = 0 THEN 1 ELSE ka END::HUGEINT AS ka
    FROM sums
)
SELECT id, clinic_id, service_code,
    ((200 * sb + kb) // (2 * kb) / 100)::DECIMAL(10,2) AS before_size,
    ((200 * sa + ka) // (2 * ka) / 100)::DECIMAL(10,2) AS after_size,
    (sign(sa * kb - sb * ka) * ((2 * abs(sa * kb - sb * ka) * 1000 + sb * ka) // (2 * sb * ka)) / 10)::DECIMAL(10,1)
        AS change_pct,
    100 * sa * kb < 85 * sb * ka AS needs_review
FROM m
