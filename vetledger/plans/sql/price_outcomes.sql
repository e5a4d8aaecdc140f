, ap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, review_id ORDER BY seq) AS r
        FROM owner_actions WHERE target_kind = 'recommendation' AND action = 'approve') WHERE r = 1
),
hp AS (SELECT clinic_id, max(txn_date) AS hp FROM ledger WHERE amount > 0 GROUP BY 1),
a AS (
    SELECT ap.*, (acted_at AT TIME ZONE 'UTC')::DATE AS ad, hp.hp FROM ap JOIN hp USING (clinic_id)
    WHERE hp.hp - (acted_at AT TIME ZONE 'UTC')::DATE >= 7
),
g AS (
    SELECT a.clinic_id, a.service_code, a.review_id, any_value(a.new_price) AS new_price,
        count(l.id) FILTER (WHERE l.txn_date >= a.ad - 30 AND l.txn_date < a.ad) AS bn,
        coalesce(sum(l.amount) FILTER (WHERE l.txn_date >= a.ad - 30 AND l.txn_date < a.ad), 0) AS br,
        count(l.id) FILTER (WHERE l.txn_date >= a.hp - 30 AND l.txn_date < a.hp) AS cn,
        coalesce(sum(l.amount) FILTER (WHERE l.txn_date >= a.hp - 30 AND l.txn_date < a.hp), 0) AS cr
    FROM a LEFT JOIN ledger l ON l.clinic_id = a.clinic_id AND l.service_code = a.service_code AND l.amount > 0
    GROUP BY a.clinic_id, a.service_code, a.review_id
),
d AS (
    SELECT *,
        CASE WHEN bn > 0 THEN (cn / 30.0 - bn / 30.0) / (bn / 30.0) ELSE 0.0 END AS vd,
        CASE WHEN br > 0 THEN (cr::DOUBLE / 30 - br::DOUBLE / 30) / (br::DOUBLE / 30) ELSE 0.0 END AS rd,
        CASE WHEN new_price > 0 THEN ((CASE WHEN cn > 0 THEN cr::DOUBLE / cn ELSE 0.0 END) - new_price::DOUBLE) / new_price::DOUBLE
             ELSE 0.0 END AS gap
    FROM g
)
SELECT clinic_id, service_code, review_id, round(vd * 100, 1)::DECIMAL(10,1) AS visit_delta_pct,
    round(rd * 100, 1)::DECIMAL(10,1) AS revenue_delta_pct, round(gap * 100, 1)::DECIMAL(10,1) AS charge_gap_pct,
    CASE WHEN bn = 0 AND cn = 0 THEN 'no_data' WHEN rd < -0.05 OR vd < -0.15 THEN 'flagged' ELSE 'ok' END AS status,
    NOT (bn = 0 AND cn = 0) AND (rd < -0.05 OR vd < -0.15) AS is_new_flag
FROM d
