-- uses: current_price_list cpi_factors.f resolve_service_names
, listed AS (
    SELECT *, year(price_set_date) AS set_year FROM current_price_list
    WHERE year(price_set_date) < 2026 AND current_price >= 5 AND total_transactions >= 10
),
factored AS (
    -- The factor as a decimal of 12 places, so uplifts that end in a 5 round exactly.
    SELECT l.*, round(coalesce(f.factor, pow(1.03, 2026 - l.set_year)), 12)::DECIMAL(30,12) AS f
    FROM listed l LEFT JOIN cpi_factors_f f ON f.yr = l.set_year
),
kept AS (
    SELECT *, annual_volume * current_price * (f - 1) AS uplift FROM factored
    WHERE current_price * (f - 1) > 0.50 AND annual_volume * current_price * (f - 1) > 5
)
SELECT k.clinic_id, k.service_code, coalesce(n.name, k.service_name, k.service_code) AS service_name,
    'inflation_catchup' AS strategy, k.current_price AS old_price,
    round(k.current_price * k.f, 2)::DECIMAL(10,2) AS suggested_price,
    round((k.f - 1) * 100, 1)::DECIMAL(10,1) AS increase_pct,
    round(k.uplift / 12, 2)::DECIMAL(18,2) AS monthly_uplift,
    round(k.uplift, 2)::DECIMAL(18,2) AS annual_uplift,
    CASE WHEN k.f - 1 > 0.15 THEN 'high' WHEN k.f - 1 > 0.08 THEN 'medium' ELSE 'low' END AS volume_risk,
    (CASE WHEN k.f - 1 > 0.15 THEN 1 WHEN k.f - 1 > 0.08 THEN 2 ELSE 3 END)::INTEGER AS priority,
    'pending' AS status
FROM kept k LEFT JOIN resolve_service_names n ON n.clinic_id = k.clinic_id AND n.service_code = k.service_code
