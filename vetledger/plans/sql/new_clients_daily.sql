, v AS (
    SELECT clinic_id, 'V' || trim(record_num) AS visit_id, id,
        coalesce(try_strptime(visit_date, '%Y-%m-%d')::DATE, try_strptime(visit_date, '%Y-%m-%d %H:%M:%S')::DATE,
                 try_strptime(visit_date, '%m/%d/%Y')::DATE) AS d,
        CASE WHEN trim(ref_id) <> '' THEN 'C' || trim(ref_id) END AS client_id
    FROM raw_visits WHERE record_num IS NOT NULL
),
visits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, visit_id ORDER BY id) AS r
                   FROM v WHERE d IS NOT NULL) WHERE r = 1
),
firsts AS (SELECT clinic_id, client_id, min(d) AS day FROM visits WHERE client_id IS NOT NULL GROUP BY ALL)
SELECT clinic_id, day, count(*) AS new_clients FROM firsts GROUP BY ALL
