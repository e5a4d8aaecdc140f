, changes AS (
    SELECT clinic_id, service_code, (max(implemented_at) AT TIME ZONE 'UTC')::DATE AS changed_on
    FROM pricing_state WHERE kind = 'recommendation' AND service_code IS NOT NULL AND implemented_at IS NOT NULL GROUP BY ALL
),
services AS (
    SELECT clinic_id, service_code FROM changes
    UNION SELECT clinic_id, service_code FROM price_tests WHERE status = 'running'
),
figures AS (
    SELECT s.*, changed_on, changed_on + 30 AS cooldown_until,
        (SELECT count(*) FROM price_tests t WHERE t.status = 'running' AND t.clinic_id = s.clinic_id
            AND t.service_code = s.service_code) AS running_tests,
        (SELECT count(*) FROM price_tests t WHERE t.status = 'running' AND t.clinic_id = s.clinic_id
            AND t.service_code = s.service_code AND t.start_date < c.changed_on) AS overridden_tests
    FROM services s LEFT JOIN changes c USING (clinic_id, service_code)
)
SELECT clinic_id, service_code, CASE WHEN cooldown_until > DATE '2025-07-01' THEN 'cooldown'
    WHEN running_tests > overridden_tests THEN 'already_running' END AS reason,
    changed_on, cooldown_until, running_tests, overridden_tests
FROM figures WHERE cooldown_until > DATE '2025-07-01' OR running_tests > 0
