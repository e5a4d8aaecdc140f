-- uses: recommendation_refresh
, queue AS (
    SELECT * FROM pricing_state WHERE kind = 'recommendation'
),
added AS (
    SELECT * FROM recommendation_refresh f
    WHERE NOT EXISTS (FROM queue q WHERE q.status = 'approved' AND q.clinic_id = f.clinic_id AND q.strategy = f.strategy
                      AND q.service_code = f.service_code)
        AND NOT (strategy = 'price_ending' AND EXISTS (
            FROM queue q WHERE q.status = 'pending' AND q.strategy = 'price_ending' AND q.clinic_id = f.clinic_id))
)
SELECT id AS stored_id, clinic_id, strategy, service_code, status, old_price, suggested_price FROM queue
WHERE (strategy = 'inflation_catchup' AND status = 'pending') IS NOT TRUE
UNION ALL SELECT NULL, clinic_id, strategy, service_code, 'pending', old_price, suggested_price FROM added
