, marks AS (
    SELECT clinic_id, max(ended_at) AS mark FROM load_runs WHERE status = 'success' GROUP BY clinic_id
),
loaded AS (
    SELECT l.clinic_id, l.txn_date AS day, l.amount, r.created_at, (r.created_at AT TIME ZONE 'UTC')::DATE + 1 AS night,
        r.created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND (mark IS NULL OR r.created_at > mark) AS fresh
    FROM ledger l JOIN landed r ON r.clinic_id = l.clinic_id AND r.id = l.id LEFT JOIN marks m ON m.clinic_id = l.clinic_id
),
runs AS (
    SELECT DISTINCT clinic_id, night, day FROM loaded WHERE fresh
)
SELECT n.clinic_id, n.night, n.day, count(*) FILTER (l.amount > 0) AS lines,
    coalesce(sum(l.amount) FILTER (l.amount > 0), 0)::DECIMAL(18,2) AS revenue,
    coalesce(sum(l.amount) FILTER (l.amount > 0 AND l.fresh AND l.night = n.night), 0)::DECIMAL(18,2) AS revenue_change
FROM runs n JOIN loaded l ON l.clinic_id = n.clinic_id AND l.day = n.day AND l.created_at < (n.night::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY ALL
