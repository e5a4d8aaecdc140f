, dates AS (
    SELECT 'raw_services' AS t, clinic_id, id, code AS req, service_date AS d, record_num AS k1, code AS k2, service_date AS k3,
        (amount IS NULL OR quantity IS NULL OR quantity <= 0) AS bad_range FROM raw_services
    UNION ALL SELECT 'raw_visits', clinic_id, id, record_num, visit_date, record_num, NULL, NULL, NULL FROM raw_visits
    UNION ALL SELECT 'raw_clients', clinic_id, id, record_num, NULL, record_num, NULL, NULL, NULL FROM raw_clients
    UNION ALL SELECT 'raw_animals', clinic_id, id, record_num, NULL, record_num, NULL, NULL,
        (weight <= 0 OR weight > 500) FROM raw_animals
    UNION ALL SELECT 'raw_appointments', clinic_id, id, record_num, appt_date, record_num, NULL, NULL, NULL FROM raw_appointments
    UNION ALL SELECT 'raw_vaccines', clinic_id, id, record_num, vaccine_date, record_num, NULL, NULL, NULL FROM raw_vaccines
),
flags AS (
    SELECT *, (req IS NULL OR trim(req) = '') AS bad_req,
        coalesce(try_strptime(d, '%Y-%m-%d'), try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%m/%d/%Y')) IS NULL AS bad_date,
        row_number() OVER (PARTITION BY t, clinic_id, k1, k2, k3 ORDER BY id) > 1 AS dup
    FROM dates
),
counts AS (
    SELECT clinic_id, t AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE bad_req) AS e_required,
        count(*) FILTER (WHERE bad_date) AS e_date, count(*) FILTER (WHERE dup) AS e_duplicate,
        count(*) FILTER (WHERE coalesce(bad_range, false)) AS e_range
    FROM flags GROUP BY ALL
),
checks AS (
    SELECT * FROM (VALUES
        ('raw_services', 'required'), ('raw_services', 'date'), ('raw_services', 'duplicate'), ('raw_services', 'range'),
        ('raw_visits', 'required'), ('raw_visits', 'date'), ('raw_visits', 'duplicate'),
        ('raw_clients', 'required'), ('raw_clients', 'duplicate'),
        ('raw_animals', 'required'), ('raw_animals', 'duplicate'), ('raw_animals', 'range'),
        ('raw_appointments', 'required'), ('raw_appointments', 'date'), ('raw_appointments', 'duplicate'),
        ('raw_vaccines', 'required'), ('raw_vaccines', 'date'), ('raw_vaccines', 'duplicate')) c(table_name, check_type)
),
grid AS (SELECT DISTINCT d.clinic_id, c.table_name, c.check_type FROM dates d CROSS JOIN checks c),
joined AS (
    SELECT g.clinic_id, g.table_name, g.check_type, coalesce(c.raw_rows, 0) AS raw_rows,
        coalesce(CASE g.check_type WHEN 'required' THEN e_required WHEN 'date' THEN e_date
                 WHEN 'duplicate' THEN e_duplicate ELSE e_range END, 0) AS error_rows
    FROM grid g LEFT JOIN counts c USING (clinic_id, table_name)
)
SELECT clinic_id, table_name, check_type, raw_rows, error_rows,
    CASE WHEN raw_rows > 0 THEN (20000 * error_rows + raw_rows) // (2 * raw_rows) / 100 ELSE 0 END::DECIMAL(7,2) AS error_pct,
    CASE WHEN raw_rows = 0 THEN 'critical'
         WHEN (20000 * error_rows + raw_rows) // (2 * raw_rows) > 500 THEN 'critical'
         WHEN (20000 * error_rows + raw_rows) // (2 * raw_rows) > 100 THEN 'warning' ELSE 'none' END AS alert
FROM joined
