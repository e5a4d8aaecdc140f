SELECT clinic_id, appointment_id, d AS appointment_date, doctor, reason, 'completed' AS status FROM (
    SELECT clinic_id, 'AP' || trim(record_num) AS appointment_id, d, nullif(trim(doctor), '') AS doctor,
        nullif(trim(reason), '') AS reason,
        row_number() OVER (PARTITION BY clinic_id, 'AP' || trim(record_num) ORDER BY id) AS r
    FROM (SELECT *, coalesce(try_strptime(appt_date, '%Y-%m-%d')::DATE, try_strptime(appt_date, '%Y-%m-%d %H:%M:%S')::DATE,
                             try_strptime(appt_date, '%m/%d/%Y')::DATE) AS d FROM raw_appointments)
    WHERE record_num IS NOT NULL AND d IS NOT NULL)
WHERE r = 1
