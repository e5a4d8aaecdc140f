-- uses: price_elasticity.events price_elasticity.x monthly_baseline
, growth AS (
    -- Mean lines per day (kept in tenths, as integers) over the months around each change.
    SELECT e.clinic_id, e.service_code, e.price_before, e.price_after,
        sum((m.lines_per_day * 10)::HUGEINT) FILTER (WHERE m.month_date <= date_trunc('month', e.change_date))
            AS sb,
        count(m.month_date) FILTER (WHERE m.month_date <= date_trunc('month', e.change_date)) AS cb,
        sum((m.lines_per_day * 10)::HUGEINT) FILTER (WHERE m.month_date >= date_trunc('month', e.change_date))
            AS sa,
        count(m.month_date) FILTER (WHERE m.month_date >= date_trunc('month', e.change_date)) AS ca
    FROM price_elasticity_events e LEFT JOIN monthly_baseline m ON m.clinic_id = e.clinic_id
        AND m.month_date >= date_trunc('month', e.before_start) AND m.month_date <= date_trunc('month', e.after_end)
    GROUP BY ALL
),
parts AS (
    -- growth = gn / gd; volume change = vn / vd; both as exact integer fractions with positive denominators.
    SELECT e.*, g.sb, g.ca,
        CASE WHEN g.sb > 0 AND g.ca > 0 THEN 100 * (g.sa * g.cb - g.sb * g.ca)::HUGEINT END AS gn,
        CASE WHEN g.sb > 0 AND g.ca > 0 THEN (g.ca * g.sb)::HUGEINT END AS gd
    FROM price_elasticity_x e JOIN growth g USING (clinic_id, service_code, price_before, price_after)
),
d AS (
    SELECT *, CASE WHEN rbn > 0 AND gd IS NOT NULL THEN vn * gd - gn * vd END AS dn,
        CASE WHEN rbn > 0 AND gd IS NOT NULL THEN vd * gd END AS dd
    FROM parts
),
a AS (
    -- adjusted elasticity = (dn / dd) / (100 (pac - pbc) / pbc) = an / ad
    SELECT *, CASE WHEN dn IS NOT NULL AND pac <> pbc THEN dn * pbc END AS an,
        CASE WHEN dn IS NOT NULL AND pac <> pbc THEN dd * 100 * (pac - pbc) END AS ad
    FROM d
)
SELECT clinic_id, service_code, price_before, price_after,
    (sign(gn) * ((2 * 10 * abs(gn) + gd) // (2 * gd)) / 10)::DECIMAL(10,1) AS clinic_growth,
    (sign(dn) * ((2 * 10 * abs(dn) + dd) // (2 * dd)) / 10)::DECIMAL(10,1) AS adjusted_change,
    (sign(an) * sign(ad) * ((2 * 1000 * abs(an) + abs(ad)) // (2 * abs(ad))) / 1000)::DECIMAL(12,3)
        AS adjusted_elasticity,
    CASE WHEN an IS NULL OR days_after = 0 THEN 'unknown' WHEN 10 * abs(an) < 3 * abs(ad) THEN 'inelastic'
         WHEN 10 * abs(an) < 8 * abs(ad) THEN 'moderate' ELSE 'elastic' END AS adjusted_label,
    CASE WHEN least(days_before, days_after) >= 60 THEN 'high' WHEN least(days_before, days_after) >= 30 THEN 'medium'
         ELSE 'low' END AS confidence,
    least(days_before, days_after)::INTEGER AS measured_days
FROM a
