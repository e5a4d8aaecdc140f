, priced AS (
    SELECT clinic_id, service_code, date_trunc('month', txn_date)::DATE AS month_date,
        round(amount / greatest(quantity, 1::DECIMAL(10,2)), 2)::DECIMAL(10,2) AS price
    FROM ledger
    WHERE amount > 0 AND quantity > 0 AND service_code <> '(N/A)'
      AND lower(description) NOT LIKE '%refund%' AND lower(description) NOT LIKE '%credit%'
      AND lower(description) NOT LIKE '%discount%'
),
counts AS (SELECT clinic_id, service_code, month_date, price, count(*) AS freq FROM priced GROUP BY ALL),
mode AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, month_date ORDER BY freq DESC, price DESC) AS r
        FROM counts) WHERE r = 1
),
numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY clinic_id, service_code ORDER BY month_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (SELECT *, CASE WHEN lag(price) OVER (PARTITION BY clinic_id, service_code ORDER BY month_date)
                         IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS new_run FROM mode)
),
runs AS (
    SELECT clinic_id, service_code, any_value(price) AS price, min(month_date) AS first_seen,
        last_day(max(month_date)) AS last_seen
    FROM numbered GROUP BY clinic_id, service_code, run HAVING sum(freq) >= 3
),
ev AS (
    SELECT clinic_id, service_code, prev_price AS price_before, price AS price_after,
        greatest(prev_first, first_seen - INTERVAL 30 DAY)::DATE AS before_start, first_seen AS change_date,
        least(last_seen + INTERVAL 1 DAY, first_seen + INTERVAL 30 DAY)::DATE AS after_end
    FROM (SELECT *, lag(price) OVER w AS prev_price, lag(first_seen) OVER w AS prev_first
          FROM runs WINDOW w AS (PARTITION BY clinic_id, service_code ORDER BY first_seen))
    WHERE prev_price IS NOT NULL AND prev_price <> price AND prev_price > 0
)
, events AS (
SELECT clinic_id, service_code, price_before, price_after, before_start, change_date, after_end FROM (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code, price_before, price_after ORDER BY change_date DESC) AS r
    FROM ev) WHERE r = 1
),
daily AS (SELECT clinic_id, service_code, txn_date, count(*) AS n FROM ledger WHERE amount > 0 GROUP BY ALL),
g AS (
    SELECT e.clinic_id, e.service_code, e.price_before, e.price_after,
        count(d.txn_date) FILTER (WHERE d.txn_date < e.change_date) AS days_before,
        count(d.txn_date) FILTER (WHERE d.txn_date >= e.change_date) AS days_after,
        coalesce(sum(d.n) FILTER (WHERE d.txn_date < e.change_date), 0) AS lines_before,
        coalesce(sum(d.n) FILTER (WHERE d.txn_date >= e.change_date), 0) AS lines_after
    FROM events e LEFT JOIN daily d ON d.clinic_id = e.clinic_id AND d.service_code = e.service_code
        AND d.txn_date >= e.before_start AND d.txn_date < e.after_end
    GROUP BY ALL
),
r AS (
    SELECT *, CASE WHEN days_before > 0 THEN lines_before ELSE 0 END::HUGEINT AS rbn,
        CASE WHEN days_before > 0 THEN days_before ELSE 1 END::HUGEINT AS rbd,
        CASE WHEN days_after > 0 THEN lines_after ELSE 0 END::HUGEINT AS ran,
        CASE WHEN days_after > 0 THEN days_after ELSE 1 END::HUGEINT AS rad,
        (price_before * 100)::HUGEINT AS pbc, (price_after * 100)::HUGEINT AS pac
    FROM g
),
x AS (
    SELECT *, (ran * rbd - rbn * rad) * 100 AS vn, rad * rbn AS vd, (ran * rbd - rbn * rad) * pbc AS en,
        rad * rbn * (pac - pbc) AS ed
    FROM r WHERE rbn <> 0 OR ran <> 0
)
SELECT clinic_id, service_code, price_before, price_after,
    (sign(pac - pbc) * ((2 * 1000 * abs(pac - pbc) + pbc) // (2 * pbc)) / 10)::DECIMAL(10,1) AS price_change_pct,
    ((2 * rbn + rbd) // (2 * rbd))::INTEGER AS volume_before, ((2 * ran + rad) // (2 * rad))::INTEGER AS volume_after,
    CASE WHEN rbn > 0 THEN sign(vn) * ((2 * 10 * abs(vn) + vd) // (2 * vd)) / 10 END::DECIMAL(10,1) AS volume_change_pct,
    CASE WHEN rbn > 0 AND pac <> pbc THEN sign(en) * sign(ed) * ((2 * 1000 * abs(en) + abs(ed)) // (2 * abs(ed))) / 1000
         END::DECIMAL(12,3) AS elasticity,
    CASE WHEN rbn = 0 OR days_after = 0 OR pac = pbc THEN 'unknown' WHEN 10 * abs(en) < 3 * abs(ed) THEN 'inelastic'
         WHEN 10 * abs(en) < 8 * abs(ed) THEN 'moderate' ELSE 'elastic' END AS elasticity_label,
    least(days_before, days_after)::INTEGER AS measured_days,
    CASE WHEN least(days_before, days_after) >= 60 THEN 'high' WHEN least(days_before, days_after) >= 30 THEN 'medium'
         ELSE 'low' END AS confidence
FROM x
