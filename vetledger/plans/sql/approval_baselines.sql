-- uses: apply_queue_decisions recommendation_refresh current_price_list
, approved AS (
    SELECT d.queue_id, d.decided_at, q.clinic_id, q.service_code, q.old_price, q.suggested_price, q.annual_uplift
    FROM apply_queue_decisions d JOIN recommendation_refresh q ON q.queue_id = d.queue_id
    WHERE d.status = 'approved'
),
-- Hundredths of a daily figure from a yearly one, as n / 730 rounded half away from zero.
halves AS (
    SELECT a.*, (2 * 100 * p.annual_revenue::HUGEINT) AS rev2, (2 * 10 * (p.annual_volume * 10)::HUGEINT) AS vol2,
        (2 * (a.annual_uplift * 100)::HUGEINT) AS up2
    FROM approved a JOIN current_price_list p ON p.clinic_id = a.clinic_id AND p.service_code = a.service_code
)
SELECT queue_id, clinic_id, service_code, (decided_at AT TIME ZONE 'UTC')::DATE AS baseline_date,
    (sign(rev2) * ((abs(rev2) + 365) // 730) / 100)::DECIMAL(10,2) AS avg_daily_revenue,
    (sign(vol2) * ((abs(vol2) + 365) // 730) / 100)::DECIMAL(10,2) AS avg_daily_volume,
    (sign(up2) * ((abs(up2) + 365) // 730) / 100)::DECIMAL(10,2) AS expected_daily_uplift,
    old_price::DECIMAL(10,2) AS old_price, suggested_price::DECIMAL(10,2) AS new_price, 'approved' AS status
FROM halves
