-- uses: recommendation_refresh
SELECT clinic_id || ':' || strategy || ':2025-07-01' AS campaign_id, clinic_id, strategy AS campaign_type,
    count(*)::BIGINT AS item_count, sum(annual_uplift)::DECIMAL(18,2) AS total_potential, 'active' AS status,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS activated_at
FROM recommendation_refresh
GROUP BY clinic_id, strategy
