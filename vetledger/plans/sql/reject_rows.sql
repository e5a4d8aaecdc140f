, dated AS (
    SELECT 'raw_visits' AS source_table, id, clinic_id, record_num,
        coalesce(try_strptime(visit_date, '%Y-%m-%d')::DATE, try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')::DATE,
                 try_strptime(visit_date, '%m/%d/%Y')::DATE) AS d
    FROM raw_visits
    UNION ALL
    SELECT 'raw_appointments', id, clinic_id, record_num,
        coalesce(try_strptime(appt_date, '%Y-%m-%d')::DATE, try_strptime(appt_date, '%Y-%m-%d %H:%M:%S')::DATE,
                 try_strptime(appt_date, '%m/%d/%Y')::DATE)
    FROM raw_appointments
    UNION ALL
    SELECT 'raw_vaccines', id, clinic_id, record_num,
        coalesce(try_strptime(vaccine_date, '%Y-%m-%d')::DATE, try_strptime(vaccine_date, '%Y-%m-%d %H:%M:%S')::DATE,
                 try_strptime(vaccine_date, '%m/%d/%Y')::DATE)
    FROM raw_vaccines
),
undated AS (
    SELECT 'raw_clients' AS source_table, id, clinic_id, record_num FROM raw_clients
    UNION ALL
    SELECT 'raw_animals', id, clinic_id, record_num FROM raw_animals
)
SELECT 'raw_services' AS source_table, id AS row_id, clinic_id,
    CASE WHEN code IS NULL OR trim(code) = '' THEN 'null_field' ELSE 'exception' END AS error_type,
    CASE WHEN code IS NULL OR trim(code) = '' THEN 'warning' ELSE 'critical' END AS severity
FROM landed
WHERE code IS NULL OR trim(code) = '' OR record_num IS NULL
UNION ALL
SELECT source_table, id, clinic_id, CASE WHEN record_num IS NULL THEN 'exception' ELSE 'bad_date' END, 'warning'
FROM dated
WHERE record_num IS NULL OR d IS NULL
UNION ALL
SELECT source_table, id, clinic_id, 'exception', 'warning'
FROM undated
WHERE record_num IS NULL
