, hp AS (SELECT clinic_id, max(txn_date) AS hp FROM ledger WHERE amount > 0 GROUP BY 1),
h AS (SELECT clinic_id, max(txn_date) AS h FROM ledger GROUP BY 1),
p AS (SELECT l.*, hp.hp, h.h FROM ledger l JOIN hp USING (clinic_id) JOIN h USING (clinic_id) WHERE l.amount > 0),
g AS (
    SELECT clinic_id, service_code,
        coalesce(sum(amount * 100) FILTER (WHERE txn_date >= hp - 90), 0)::HUGEINT AS r90,
        (sum(amount * 100) FILTER (WHERE txn_date >= hp - 180 AND txn_date < hp - 90))::HUGEINT AS p90,
        coalesce(sum(amount * 100) FILTER (WHERE txn_date >= hp - 30), 0)::HUGEINT AS r30,
        (sum(amount * 100) FILTER (WHERE txn_date >= hp - 60 AND txn_date < hp - 30))::HUGEINT AS p30,
        count(*) FILTER (WHERE txn_date >= h - 90) AS vr,
        count(*) FILTER (WHERE txn_date >= h - 180 AND txn_date < h - 90) AS vp
    FROM p GROUP BY ALL
)
SELECT clinic_id, service_code,
    CASE WHEN p90 > 0 THEN sign(r90 - p90) * ((2 * 1000 * abs(r90 - p90) + p90) // (2 * p90)) / 10 END::DECIMAL(10,1) AS rev_trend_90,
    CASE WHEN p30 > 0 THEN sign(r30 - p30) * ((2 * 1000 * abs(r30 - p30) + p30) // (2 * p30)) / 10 END::DECIMAL(10,1) AS rev_trend_30,
    CASE WHEN vr > 0 AND vp > 0 THEN sign(vr - vp) * ((2 * 1000 * abs(vr - vp) + vp) // (2 * vp)) / 10 END::DECIMAL(10,1) AS vol_trend_90
FROM g
