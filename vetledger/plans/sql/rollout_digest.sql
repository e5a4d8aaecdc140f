SELECT clinic_id, count(*) AS tracked, count(*) FILTER (WHERE status = 'running') AS running,
    count(*) FILTER (WHERE status = 'concluded' AND decision = 'success') AS success,
    count(*) FILTER (WHERE status = 'concluded' AND decision = 'monitor') AS monitor,
    count(*) FILTER (WHERE status = 'concluded' AND decision = 'alert') AS alert,
    count(*) FILTER (WHERE status = 'concluded' AND decision = 'review') AS review,
    coalesce(sum(net_revenue_change) FILTER (WHERE status = 'concluded' AND decision = 'success'), 0)::DECIMAL(18,2) AS success_net
FROM price_tests WHERE experiment_type = 'phase1_rollout' GROUP BY clinic_id
