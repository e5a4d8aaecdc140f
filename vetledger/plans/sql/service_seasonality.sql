, m AS (SELECT clinic_id, service_code, month(txn_date) AS mo, count(*) AS c FROM ledger WHERE amount > 0 GROUP BY ALL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY c DESC, mo) AS pk,
        row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY c, mo) AS lo
    FROM m
)
SELECT clinic_id, service_code, max(mo) FILTER (WHERE pk = 1)::INTEGER AS peak_month,
    max(mo) FILTER (WHERE lo = 1)::INTEGER AS low_month,
    CASE WHEN count(*) > 1 THEN round(stddev_samp(c) / avg(c), 3) END::DECIMAL(10,3) AS volatility
FROM r GROUP BY ALL
