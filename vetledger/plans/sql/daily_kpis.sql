, v AS (
    SELECT * FROM (
        SELECT clinic_id, id, 'V' || trim(record_num) AS visit_id,
            coalesce(try_strptime(visit_date, '%Y-%m-%d')::DATE, try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')::DATE,
                     try_strptime(visit_date, '%m/%d/%Y')::DATE) AS d,
            CASE WHEN trim(ref_id) <> '' THEN 'C' || trim(ref_id) END AS client_id
        FROM raw_visits WHERE record_num IS NOT NULL)
    WHERE d IS NOT NULL
),
visits AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, visit_id ORDER BY id) AS r FROM v) WHERE r = 1),
newc AS (
    SELECT clinic_id, day, count(*) AS new_clients FROM (
        SELECT clinic_id, client_id, min(d) AS day FROM visits WHERE client_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
vx AS (
    SELECT clinic_id, d AS day, count(*) AS vaccines FROM (
        SELECT clinic_id, coalesce(try_strptime(vaccine_date, '%Y-%m-%d')::DATE,
            try_strptime(vaccine_date, '%Y-%m-%d %H:%M:%S')::DATE, try_strptime(vaccine_date, '%m/%d/%Y')::DATE) AS d
        FROM raw_vaccines WHERE record_num IS NOT NULL) WHERE d IS NOT NULL GROUP BY ALL
),
ap AS (
    SELECT clinic_id, d AS day, count(*) AS appointments FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, 'AP' || trim(record_num) ORDER BY id) AS r FROM (
            SELECT clinic_id, id, record_num, coalesce(try_strptime(appt_date, '%Y-%m-%d')::DATE,
                try_strptime(appt_date, '%Y-%m-%d %H:%M:%S')::DATE, try_strptime(appt_date, '%m/%d/%Y')::DATE) AS d
            FROM raw_appointments WHERE record_num IS NOT NULL) WHERE d IS NOT NULL)
    WHERE r = 1 GROUP BY ALL
),
sales AS (
    SELECT clinic_id, txn_date AS day, sum(amount * 100)::HUGEINT AS cents, count(*) AS paid_lines,
        count(DISTINCT service_code) AS services
    FROM ledger WHERE amount > 0 GROUP BY ALL
),
vd AS (SELECT clinic_id, d AS day, count(*) AS visits FROM visits GROUP BY ALL),
clinics AS (
    SELECT clinic_id FROM ledger UNION SELECT clinic_id FROM visits UNION SELECT clinic_id FROM vx
    UNION SELECT clinic_id FROM ap
),
spine AS (
    SELECT clinic_id, unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM clinics
)
SELECT s.clinic_id, s.day, (coalesce(cents, 0) / 100)::DECIMAL(18,2) AS revenue, coalesce(paid_lines, 0) AS paid_lines,
    coalesce(services, 0) AS services, coalesce(visits, 0) AS visits, coalesce(new_clients, 0) AS new_clients,
    coalesce(vaccines, 0) AS vaccines, coalesce(appointments, 0) AS appointments,
    CASE WHEN coalesce(visits, 0) > 0 THEN sign(coalesce(cents, 0)) * ((2 * abs(coalesce(cents, 0)) + visits) // (2 * visits)) / 100
         ELSE 0 END::DECIMAL(18,2) AS revenue_per_visit
FROM spine s LEFT JOIN sales USING (clinic_id, day) LEFT JOIN vd USING (clinic_id, day)
LEFT JOIN newc USING (clinic_id, day) LEFT JOIN vx USING (clinic_id, day) LEFT JOIN ap USING (clinic_id, day)
