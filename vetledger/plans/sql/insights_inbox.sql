, t AS (
    SELECT *, CASE
        WHEN experiment_type = 'phase1_rollout' AND decision = 'alert' THEN 1
        WHEN experiment_type IS DISTINCT FROM 'phase1_rollout' AND decision = 'review' THEN 2
        WHEN experiment_type IS DISTINCT FROM 'phase1_rollout' AND decision = 'revert'
             AND decided_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00' THEN 3
        WHEN decision IN ('success', 'push') AND decided_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00' THEN 4
        WHEN decision IN ('monitor', 'hold') AND decided_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00' THEN 5
    END AS k
    FROM price_tests
),
d AS (
    SELECT t.id, bool_or(a.seq IS NOT NULL) AS dismissed
    FROM t LEFT JOIN owner_actions a ON a.action = 'dismiss_insight' AND a.clinic_id = t.clinic_id
        AND a.service_code = t.service_code AND a.acted_at >= t.decided_at
    WHERE t.k IS NOT NULL GROUP BY t.id
)
SELECT clinic_id, row_number() OVER (PARTITION BY clinic_id ORDER BY k, decided_at DESC, id)::INTEGER AS position,
    ['rollout_alert', 'engine_review', 'engine_revert', 'success', 'monitor'][k] AS insight_type,
    ['urgent', 'high', 'medium', 'low', 'low'][k] AS priority, id AS experiment_id, service_code,
    CASE k WHEN 1 THEN ['revert_price', 'dismiss'] WHEN 2 THEN ['keep_price', 'revert_price', 'dismiss']
           ELSE ['dismiss'] END AS actions, dismissed
FROM t JOIN d USING (id) WHERE k IS NOT NULL
