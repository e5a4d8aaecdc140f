-- uses: recommendation_refresh
, acts AS (
    SELECT *, CASE strategy WHEN '99_pricing' THEN 'price_ending' WHEN 'inflation' THEN 'inflation_catchup'
        ELSE strategy END AS strat
    FROM owner_actions WHERE target_kind = 'recommendation' AND action IN ('approve', 'dismiss')
),
firsts AS (
    SELECT * FROM (
        SELECT q.queue_id, a.action, a.acted_at, a.user_id, a.reason,
            row_number() OVER (PARTITION BY q.queue_id ORDER BY a.seq) AS r
        FROM recommendation_refresh q
        JOIN acts a ON a.clinic_id = q.clinic_id AND a.strat = q.strategy AND a.service_code = q.service_code)
    WHERE r = 1
)
SELECT q.queue_id,
    CASE f.action WHEN 'approve' THEN 'approved' WHEN 'dismiss' THEN 'dismissed' ELSE 'pending' END AS status,
    f.acted_at AS decided_at,
    CASE WHEN f.action = 'approve' THEN f.user_id END AS decided_by,
    CASE WHEN f.action = 'dismiss' AND trim(f.reason) <> '' THEN f.reason END AS dismiss_reason
FROM recommendation_refresh q LEFT JOIN firsts f ON f.queue_id = q.queue_id
