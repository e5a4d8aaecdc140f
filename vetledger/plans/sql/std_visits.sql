, v AS (
    SELECT *, coalesce(try_strptime(visit_date, '%Y-%m-%d')::DATE, try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')::DATE,
                       try_strptime(visit_date, '%m/%d/%Y')::DATE) AS d
    FROM raw_visits
)
SELECT clinic_id, visit_id, d AS visit_date, client_id, patient_id, doctor FROM (
    SELECT clinic_id, 'V' || trim(record_num) AS visit_id, d,
        CASE WHEN trim(ref_id) <> '' THEN 'C' || trim(ref_id) END AS client_id,
        CASE WHEN trim(type_code) <> '' THEN 'A' || trim(type_code) END AS patient_id,
        nullif(trim(doctor), '') AS doctor,
        row_number() OVER (PARTITION BY clinic_id, 'V' || trim(record_num) ORDER BY id) AS r
    FROM v WHERE record_num IS NOT NULL AND d IS NOT NULL)
WHERE r = 1
