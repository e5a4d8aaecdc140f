, v AS (
    SELECT * FROM (
        SELECT clinic_id, id, 'V' || trim(record_num) AS visit_id,
            coalesce(try_strptime(visit_date, '%Y-%m-%d')::DATE, try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')::DATE,
                     try_strptime(visit_date, '%m/%d/%Y')::DATE) AS d
        FROM raw_visits WHERE record_num IS NOT NULL)
    WHERE d IS NOT NULL
),
visits AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, visit_id ORDER BY id) AS r FROM v) WHERE r = 1),
vm AS (SELECT clinic_id, date_trunc('month', d)::DATE AS month_date, count(*) AS visits FROM visits GROUP BY ALL),
sm AS (
    SELECT clinic_id, date_trunc('month', txn_date)::DATE AS month_date, sum(amount * 100)::HUGEINT AS cents,
        count(DISTINCT txn_id) AS invoices, count(DISTINCT service_code) AS services
    FROM ledger WHERE amount > 0 GROUP BY ALL
)
SELECT clinic_id, month_date, (coalesce(cents, 0) / 100)::DECIMAL(18,2) AS revenue, coalesce(visits, 0) AS visits,
    coalesce(invoices, 0) AS invoices,
    CASE WHEN invoices > 0 THEN (2 * cents + invoices) // (2 * invoices) / 100 END::DECIMAL(18,2) AS mean_invoice,
    coalesce(services, 0) AS services
FROM sm FULL OUTER JOIN vm USING (clinic_id, month_date)
