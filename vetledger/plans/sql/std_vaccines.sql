SELECT id, clinic_id, 'A' || trim(record_num) AS patient_id, d AS vaccine_date,
    nullif(trim(manufacturer), '') AS vaccine_name, nullif(trim(doctor), '') AS doctor
FROM (SELECT *, coalesce(try_strptime(vaccine_date, '%Y-%m-%d')::DATE,
                         try_strptime(vaccine_date, '%Y-%m-%d %H:%M:%S')::DATE,
                         try_strptime(vaccine_date, '%m/%d/%Y')::DATE) AS d FROM raw_vaccines)
WHERE record_num IS NOT NULL AND d IS NOT NULL
