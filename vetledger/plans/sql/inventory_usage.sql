-- uses: inventory_receipts
, bought AS (
    SELECT r.clinic_id, coalesce((
            SELECT nullif(trim(i.service_code), '') FROM raw_items i WHERE i.clinic_id = r.clinic_id AND i.code = r.product_code
            ORDER BY i.created_at DESC, i.id DESC LIMIT 1), r.product_code) AS service_code, r.quantity, r.unit_cost, r.movement_date
    FROM inventory_receipts r WHERE r.product_code IS NOT NULL
),
per AS (
    SELECT clinic_id, service_code, round(sum(quantity), 2)::DECIMAL(18,2) AS units_bought,
        round(sum(quantity::DECIMAL(18,6) * unit_cost), 2)::DECIMAL(18,2) AS cost, max(movement_date) AS last_bought
    FROM bought GROUP BY ALL
),
billed AS (
    SELECT clinic_id, service_code, sum(quantity)::DECIMAL(18,2) AS q, sum(amount)::DECIMAL(18,2) AS a
    FROM ledger WHERE amount > 0 AND quantity > 0 GROUP BY ALL
)
SELECT clinic_id, service_code, units_bought, cost, last_bought, coalesce(q, 0)::DECIMAL(18,2) AS units_billed,
    coalesce(a, 0)::DECIMAL(18,2) AS revenue, units_bought - coalesce(q, 0) AS units_left
FROM per LEFT JOIN billed USING (clinic_id, service_code)
