-- uses: reject_rows
, sources AS (
    SELECT 'transactions' AS entity, 'raw_services' AS source_table, clinic_id FROM landed
    UNION ALL SELECT 'services', 'raw_items', clinic_id FROM raw_items
    UNION ALL SELECT 'visits', 'raw_visits', clinic_id FROM raw_visits
    UNION ALL SELECT 'clients', 'raw_clients', clinic_id FROM raw_clients
    UNION ALL SELECT 'patients', 'raw_animals', clinic_id FROM raw_animals
    UNION ALL SELECT 'appointments', 'raw_appointments', clinic_id FROM raw_appointments
    UNION ALL SELECT 'vaccines', 'raw_vaccines', clinic_id FROM raw_vaccines
),
wanted AS (
    SELECT c.clinic_id, e.entity, e.source_table,
        (SELECT count(*) FROM sources s WHERE s.clinic_id = c.clinic_id AND s.entity = e.entity) AS n,
        (SELECT count(*) FROM reject_rows r WHERE r.clinic_id = c.clinic_id AND r.source_table = e.source_table) AS bad
    FROM clinic_setup c CROSS JOIN (SELECT DISTINCT entity, source_table FROM sources) e
),
logged AS (
    SELECT clinic_id, unnest(errors).error_type AS error_type FROM load_runs
)
SELECT clinic_id, 'no_rows' AS kind, entity AS subject, 'critical' AS severity, 0::BIGINT AS error_rows FROM wanted WHERE n = 0
UNION ALL
    SELECT clinic_id, 'error_rate', entity, CASE WHEN bad / n > 0.05 THEN 'critical' ELSE 'warning' END, bad
    FROM wanted WHERE n > 0 AND bad / n > 0.01
UNION ALL
    SELECT r.clinic_id, 'new_error_type', r.error_type, 'warning', count(*)
    FROM reject_rows r JOIN clinic_setup USING (clinic_id)
    WHERE NOT EXISTS (FROM logged g WHERE g.clinic_id = r.clinic_id AND g.error_type = r.error_type)
    GROUP BY r.clinic_id, r.error_type
