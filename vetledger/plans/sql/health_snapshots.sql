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
clinics AS (SELECT clinic_id FROM ledger UNION SELECT clinic_id FROM visits),
spine AS (
    SELECT clinic_id, unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day FROM clinics
),
rev AS (SELECT clinic_id, txn_date AS day, sum(amount) AS revenue FROM ledger WHERE amount > 0 GROUP BY ALL),
ex AS (
    SELECT clinic_id, txn_date AS day, count(*) AS exam_count, sum(amount) AS exam_revenue FROM ledger
    WHERE description LIKE '%HC%' OR description LIKE '%HEF%' GROUP BY ALL
),
vd AS (SELECT clinic_id, d AS day, count(*) AS visits, count(DISTINCT client_id) AS clients FROM visits GROUP BY ALL)
SELECT s.clinic_id, s.day, coalesce(revenue, 0)::DECIMAL(18,2) AS daily_revenue, coalesce(visits, 0) AS daily_visits,
    coalesce(clients, 0) AS unique_clients, coalesce(exam_count, 0) AS exam_count,
    coalesce(exam_revenue, 0)::DECIMAL(18,2) AS exam_revenue,
    CASE WHEN coalesce(visits, 0) > 0 THEN floor(100 * coalesce(revenue, 0)::DOUBLE / visits + 0.5) / 100 ELSE 0 END::DECIMAL(18,2)
        AS avg_visit_value
FROM spine s LEFT JOIN rev USING (clinic_id, day) LEFT JOIN ex USING (clinic_id, day) LEFT JOIN vd USING (clinic_id, day)
