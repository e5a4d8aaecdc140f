-- uses: price_ending_campaign inflation_campaign
, queued AS (
    SELECT clinic_id, strategy, service_code, service_name, old_price, suggested_price, annual_uplift, priority, status
    FROM price_ending_campaign
    UNION ALL
    SELECT clinic_id, strategy, service_code, service_name, old_price, suggested_price, annual_uplift, priority, status
    FROM inflation_campaign
)
SELECT clinic_id || ':' || strategy || ':' || service_code AS queue_id, clinic_id, strategy, service_code, service_name,
    old_price, suggested_price, annual_uplift, priority, status
FROM queued
