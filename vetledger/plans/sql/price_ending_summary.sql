, lines AS (
    SELECT clinic_id, amount, quantity,
        amount > 0 AND quantity >= 1 AND lower(description) NOT LIKE '%declined%' AS clean,
        CASE WHEN quantity <> 0 THEN amount::DECIMAL(38,12) / quantity END AS u
    FROM ledger WHERE txn_date >= DATE '2024-01-01' AND txn_date < DATE '2025-01-01'
),
terms AS (
    SELECT *, (round(u * 100, 0) % 100) IN (95, 99) AS charm,
        (CASE WHEN floor(u) + 0.99 > u THEN floor(u) + 0.99 ELSE floor(u) + 1.99 END)::DECIMAL(12,2) AS nx
    FROM lines
),
elig AS (SELECT *, clean AND u >= 5 AND NOT charm AS eligible, (nx * quantity - amount) AS gain FROM terms)
SELECT clinic_id, count(*) FILTER (WHERE clean) AS clean_lines, count(*) FILTER (WHERE eligible) AS eligible_lines,
    coalesce(round(sum(gain) FILTER (WHERE eligible), 2), 0)::DECIMAL(18,2) AS total_gain,
    coalesce(round(sum(gain) FILTER (WHERE eligible) / 12, 2), 0)::DECIMAL(18,2) AS monthly_gain
FROM elig GROUP BY clinic_id
