-- uses: activate_campaigns std_visits
, rev AS (
    SELECT clinic_id, txn_date, (sum(amount) * 100)::HUGEINT AS cents FROM ledger
    WHERE amount > 0 AND txn_date >= DATE '2025-07-01' - 90 GROUP BY clinic_id, txn_date
),
exam AS (
    SELECT clinic_id, txn_date, count(*) AS n, (sum(amount) * 100)::HUGEINT AS cents FROM ledger
    WHERE (description LIKE '%HC%' OR description LIKE '%HEF%') AND txn_date >= DATE '2025-07-01' - 90
    GROUP BY clinic_id, txn_date
),
vis AS (
    SELECT clinic_id, visit_date, count(*) AS n, count(DISTINCT client_id) AS u FROM std_visits
    WHERE visit_date >= DATE '2025-07-01' - 90 GROUP BY clinic_id, visit_date
),
per AS (
    SELECT c.campaign_id,
        (SELECT sum(cents) FROM rev WHERE rev.clinic_id = c.clinic_id AND cents > 0) AS rev_c,
        (SELECT count(*) FROM rev WHERE rev.clinic_id = c.clinic_id AND cents > 0) AS rev_d,
        (SELECT sum(n) FROM exam WHERE exam.clinic_id = c.clinic_id) AS ex_n,
        (SELECT sum(cents) FROM exam WHERE exam.clinic_id = c.clinic_id) AS ex_c,
        (SELECT count(*) FROM exam WHERE exam.clinic_id = c.clinic_id) AS ex_d,
        (SELECT sum(n) FROM vis WHERE vis.clinic_id = c.clinic_id) AS v_n,
        (SELECT sum(u) FROM vis WHERE vis.clinic_id = c.clinic_id) AS v_u,
        (SELECT count(*) FROM vis WHERE vis.clinic_id = c.clinic_id) AS v_d
    FROM activate_campaigns c
),
-- Hundredths of each value as (numerator, denominator), rounded below as floor(n / d + 1/2).
parts AS (
    SELECT campaign_id, 'daily_revenue' AS metric, rev_c::HUGEINT AS n, rev_d::HUGEINT AS d FROM per
    UNION ALL SELECT campaign_id, 'daily_visits', 100 * v_n::HUGEINT, v_d FROM per
    UNION ALL SELECT campaign_id, 'exam_count', 100 * ex_n::HUGEINT, ex_d FROM per
    UNION ALL SELECT campaign_id, 'exam_revenue', ex_c::HUGEINT, ex_d FROM per
    UNION ALL SELECT campaign_id, 'avg_visit_value', rev_c::HUGEINT, v_n::HUGEINT FROM per
    UNION ALL SELECT campaign_id, 'unique_clients', 100 * v_u::HUGEINT, v_d FROM per
),
halves AS (SELECT campaign_id, metric, 2 * n + d AS num, 2 * d AS den FROM parts WHERE coalesce(d, 0) > 0)
SELECT p.campaign_id, p.metric,
    (coalesce(CASE WHEN h.num >= 0 THEN h.num // h.den ELSE -((-h.num + h.den - 1) // h.den) END, 0) / 100)
        ::DECIMAL(18,2) AS baseline_value,
    (-10)::DECIMAL(6,2) AS alert_threshold
FROM parts p LEFT JOIN halves h ON h.campaign_id = p.campaign_id AND h.metric = p.metric
