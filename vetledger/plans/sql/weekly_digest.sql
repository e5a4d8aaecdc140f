, t AS (
    SELECT *, (decided_at AT TIME ZONE 'UTC')::DATE AS dd FROM price_tests
    WHERE experiment_type IS DISTINCT FROM 'phase1_rollout'
),
g AS (
    SELECT clinic_id,
        count(*) FILTER (WHERE start_date BETWEEN DATE '2025-06-24' AND DATE '2025-07-01') AS started,
        count(*) FILTER (WHERE dd BETWEEN DATE '2025-06-24' AND DATE '2025-07-01' AND decision = 'push') AS pushed,
        count(*) FILTER (WHERE dd BETWEEN DATE '2025-06-24' AND DATE '2025-07-01' AND decision = 'revert') AS reverted,
        count(*) FILTER (WHERE dd BETWEEN DATE '2025-06-24' AND DATE '2025-07-01' AND decision = 'hold') AS held,
        count(*) FILTER (WHERE dd BETWEEN DATE '2025-06-24' AND DATE '2025-07-01' AND decision = 'review') AS reviewed,
        sum(net_revenue_change) FILTER (WHERE dd BETWEEN DATE '2025-06-24' AND DATE '2025-07-01' AND decision = 'push') AS push_net,
        count(*) FILTER (WHERE status = 'running') AS running
    FROM t GROUP BY clinic_id
)
SELECT c.clinic_id, coalesce(started, 0) AS started, coalesce(pushed, 0) AS pushed, coalesce(reverted, 0) AS reverted,
    coalesce(held, 0) AS held, coalesce(reviewed, 0) AS reviewed, coalesce(push_net, 0)::DECIMAL(18,2) AS push_net,
    coalesce(running, 0) AS running
FROM (SELECT DISTINCT clinic_id FROM price_tests) c LEFT JOIN g USING (clinic_id)
