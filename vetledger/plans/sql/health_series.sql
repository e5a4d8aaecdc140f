-- uses: activate_campaigns campaign_baselines health_snapshots
, vals AS (
    SELECT clinic_id, day, 'daily_revenue' AS metric, daily_revenue::DECIMAL(18,2) AS value FROM health_snapshots
    UNION ALL SELECT clinic_id, day, 'daily_visits', daily_visits::DECIMAL(18,2) FROM health_snapshots
    UNION ALL SELECT clinic_id, day, 'exam_count', exam_count::DECIMAL(18,2) FROM health_snapshots
    UNION ALL SELECT clinic_id, day, 'exam_revenue', exam_revenue::DECIMAL(18,2) FROM health_snapshots
    UNION ALL SELECT clinic_id, day, 'avg_visit_value', avg_visit_value::DECIMAL(18,2) FROM health_snapshots
    UNION ALL SELECT clinic_id, day, 'unique_clients', unique_clients::DECIMAL(18,2) FROM health_snapshots
)
SELECT b.campaign_id, b.metric, v.day, v.value, b.baseline_value AS baseline,
    v.value < b.baseline_value
        * (1 + (CASE WHEN coalesce(b.alert_threshold, 0) = 0 THEN -10 ELSE b.alert_threshold END) / 100) AS below
FROM campaign_baselines b
JOIN activate_campaigns c ON c.campaign_id = b.campaign_id
JOIN vals v ON v.clinic_id = c.clinic_id AND v.metric = b.metric
