, entries AS (
    SELECT id AS campaign, clinic_id, activated_at, unnest(range(1, len(items) + 1)) AS position, unnest(items) AS i
    FROM pricing_state WHERE kind = 'campaign' AND status = 'active'
),
live AS (
    SELECT clinic_id, service_code, price FROM live_prices
    QUALIFY row_number() OVER (PARTITION BY clinic_id, service_code ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
),
judged AS (
    SELECT e.*, i.service_code AS code, coalesce(i.status, '') AS old_status,
        EXISTS (FROM live l WHERE l.clinic_id = e.clinic_id AND l.service_code = i.service_code AND l.price > 0
                AND abs(l.price - i.suggested_price) < 0.01)
        OR EXISTS (FROM owner_actions a WHERE a.target_kind = 'campaign_item' AND a.action = 'implement'
                   AND a.clinic_id = e.clinic_id AND a.service_code = i.service_code AND a.acted_at >= e.activated_at) AS done,
        EXISTS (FROM owner_actions a WHERE a.target_kind = 'campaign_item' AND a.action = 'skip'
                AND a.clinic_id = e.clinic_id AND a.service_code = i.service_code AND a.acted_at >= e.activated_at) AS skipped
    FROM entries e WHERE i IS NOT NULL
),
named AS (
    SELECT *, CASE WHEN old_status = 'implemented' OR done THEN 'implemented'
        WHEN old_status = 'skipped' OR skipped THEN 'skipped' ELSE 'pending' END AS new_status
    FROM judged
)
SELECT campaign, position::INTEGER AS position, clinic_id, code AS service_code, new_status AS status,
    coalesce(CASE WHEN old_status = 'implemented' THEN i.captured WHEN new_status = 'implemented' THEN i.potential END, 0)::DECIMAL(18,2) AS captured,
    CASE WHEN new_status <> old_status AND new_status <> 'pending' THEN 'item_' || new_status END AS event
FROM named
