, items AS (
    SELECT * FROM (
        SELECT clinic_id, trim(code) AS code, coalesce(nullif(trim(name), ''), trim(code)) AS name,
            round(unit_cost, 2)::DECIMAL(10,2) AS cost, trim(service_code) AS svc,
            row_number() OVER (PARTITION BY clinic_id, trim(code) ORDER BY unit_cost DESC NULLS FIRST, id) AS r
        FROM raw_items WHERE trim(code) <> '') WHERE r = 1
),
first_type AS (
    SELECT clinic_id, service_code AS svc, service_type AS category FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY id) AS r FROM std) WHERE r = 1
),
prices AS (
    SELECT clinic_id, service_code AS code, sum(amount * 100)::HUGEINT AS a, count(*) AS n FROM std GROUP BY ALL
)
SELECT i.clinic_id, i.code, i.name, coalesce(f.category, 'other') AS category,
    (sign(p.a) * ((2 * abs(p.a) + p.n) // (2 * p.n)) / 100)::DECIMAL(10,2) AS price, i.cost, true AS active
FROM items i LEFT JOIN first_type f ON f.clinic_id = i.clinic_id AND f.svc = i.svc
LEFT JOIN prices p ON p.clinic_id = i.clinic_id AND p.code = i.code
