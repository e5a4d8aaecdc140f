, a AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY seq) AS r
                   FROM owner_actions WHERE target_kind = 'insight') WHERE r = 1
),
tg AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY decided_at DESC, id DESC) AS r
                   FROM price_tests WHERE decision IS NOT NULL) WHERE r = 1
)
SELECT a.seq, a.clinic_id, a.service_code, tg.id AS experiment_id, a.action AS event_type, tg.id IS NOT NULL AS applied,
    CASE WHEN tg.id IS NOT NULL AND a.action = 'revert_price' THEN tg.old_price END AS restored_price
FROM a LEFT JOIN tg ON tg.clinic_id = a.clinic_id AND tg.service_code = a.service_code
