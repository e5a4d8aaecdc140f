, lines AS (
    SELECT clinic_id, service_code, description, amount, quantity, amount::DOUBLE / quantity::DOUBLE AS u
    FROM ledger
    WHERE txn_date >= DATE '2024-01-01' AND txn_date < DATE '2025-01-01'
      AND amount > 0 AND quantity >= 1 AND lower(description) NOT LIKE '%declined%'
),
terms AS (
    SELECT *, (round(u * 100) % 100) IN (95, 99) AS charm,
        (CASE WHEN floor(u) + 0.99 > u THEN floor(u) + 0.99 ELSE floor(u) + 1.99 END)::DECIMAL(12,2) AS nx
    FROM lines
),
per AS (
    SELECT clinic_id, service_code, min(description) AS name, avg(u) AS mean_u, count(*) AS lines,
        sum(quantity)::DECIMAL(18,2) AS units,
        (sum(nx * quantity - amount) FILTER (WHERE u >= 5 AND NOT charm) * 10000)::HUGEINT AS pot,
        sum(nx * quantity - amount) FILTER (WHERE NOT charm) AS rank_gain
    FROM terms GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY rank_gain DESC, encode(service_code)) AS rank
    FROM per WHERE mean_u >= 5 AND rank_gain > 0
)
SELECT clinic_id, rank::INTEGER AS rank, service_code, name, round(mean_u, 2)::DECIMAL(10,2) AS unit_price, lines, units,
    round(99 / mean_u, 1)::DECIMAL(10,1) AS pct_increase,
    (coalesce((2 * pot + 100) // 200, 0) / 100)::DECIMAL(18,2) AS potential
FROM ranked WHERE rank <= 15
