, counts AS (
    SELECT clinic_id, service_code, description, count(*) AS n FROM ledger
    WHERE amount > 0 AND trim(description) <> '' GROUP BY ALL
),
best AS (
    SELECT clinic_id, service_code, description AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY n DESC, encode(description)) AS r
        FROM counts) WHERE r = 1
)
SELECT s.clinic_id, s.service_code, b.name
FROM (SELECT DISTINCT clinic_id, service_code FROM ledger) s LEFT JOIN best b USING (clinic_id, service_code)
