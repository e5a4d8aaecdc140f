, f AS (
    SELECT *, lower(trim(record_type)) AS t,
        sum(CASE WHEN lower(trim(record_type)) = 'header' THEN 1 ELSE 0 END) OVER (
            PARTITION BY clinic_id ORDER BY record_num NULLS FIRST, lower(trim(record_type)) NULLS FIRST,
                coalesce(item_code, ''), id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_seq
    FROM po_feed WHERE record_num IS NOT NULL
),
kept AS (
    SELECT clinic_id, header_seq FROM f
    WHERE t = 'header' AND header_seq > 0 AND try_strptime(order_date, '%Y-%m-%d')::DATE >= DATE '2019-01-01'
      AND try_strptime(order_date, '%Y-%m-%d')::DATE < DATE '2025-07-01'
),
lines AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.clinic_id, f.header_seq ORDER BY record_num NULLS FIRST,
        coalesce(item_code, ''), id)::INTEGER AS line_num
    FROM f SEMI JOIN kept USING (clinic_id, header_seq) WHERE f.t = 'line_item'
),
keyed AS (
    SELECT clinic_id, code AS k, 0 AS kind, * EXCLUDE (clinic_id) FROM raw_items WHERE code IS NOT NULL
    UNION ALL
    SELECT clinic_id, service_code AS k, 1 AS kind, * EXCLUDE (clinic_id) FROM raw_items WHERE service_code IS NOT NULL
),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clinic_id, k ORDER BY kind, created_at DESC, id DESC) AS r
                   FROM keyed) WHERE r = 1
),
m AS (
    SELECT l.clinic_id, l.header_seq, l.line_num, l.item_code, b.code AS matched_code, b.code IS NOT NULL AS matched,
        b.uom, lower(coalesce(b.dosage_form, '')) AS form, lower(coalesce(b.name, '')) AS nm, b.pack_size,
        l.quantity, l.cost, b.k IS NOT NULL AS hit
    FROM lines l LEFT JOIN best b ON b.clinic_id = l.clinic_id AND b.k = l.item_code
),
u AS (
    SELECT *, CASE
        WHEN trim(coalesce(uom, '')) <> '' THEN CASE
            WHEN lower(trim(uom)) IN ('ea', 'each', 'unit', 'units', 'cnt', 'count') THEN 'ea'
            WHEN lower(trim(uom)) IN ('tab', 'tabs', 'tablet', 'tablets') THEN 'tab'
            WHEN lower(trim(uom)) IN ('cap', 'caps', 'capsule', 'capsules') THEN 'cap'
            WHEN lower(trim(uom)) IN ('box', 'boxes', 'bx') THEN 'box'
            WHEN lower(trim(uom)) IN ('bottle', 'bottles', 'btl') THEN 'bottle'
            WHEN lower(trim(uom)) IN ('pack', 'packs', 'pkt') THEN 'pack'
            WHEN lower(trim(uom)) IN ('dose', 'doses') THEN 'dose'
            WHEN lower(trim(uom)) IN ('vial', 'vials') THEN 'vial'
            WHEN lower(trim(uom)) IN ('tube', 'tubes') THEN 'tube'
            WHEN lower(trim(uom)) IN ('bag', 'bags') THEN 'bag'
            WHEN lower(trim(uom)) IN ('can', 'cans') THEN 'can'
            WHEN lower(trim(uom)) IN ('kit', 'kits') THEN 'kit'
            WHEN lower(trim(uom)) IN ('pair', 'pairs') THEN 'pair'
            WHEN lower(trim(uom)) IN ('ml', 'milliliter', 'milliliters') THEN 'ml'
            WHEN lower(trim(uom)) IN ('l', 'liter', 'liters') THEN 'l'
            WHEN lower(trim(uom)) IN ('g', 'gram', 'grams') THEN 'g'
            WHEN lower(trim(uom)) IN ('kg', 'kilogram', 'kilograms') THEN 'kg'
            END
        WHEN form LIKE '%tablet%' OR regexp_matches(nm, '\b(tab|tabs|tablet|tablets)\b') THEN 'tab'
        WHEN form LIKE '%capsule%' OR regexp_matches(nm, '\b(cap|caps|capsule|capsules)\b') THEN 'cap'
        WHEN form LIKE '%inject%' OR nm LIKE '%vial%' THEN 'vial'
        WHEN form LIKE '%liquid%' OR nm LIKE '%ml%' THEN 'ml'
        WHEN nm LIKE '%kg%' THEN 'kg'
        WHEN nm LIKE '%gram%' OR nm LIKE '% g %' THEN 'g'
        END AS normalized_uom
    FROM m
)
, po AS (
SELECT clinic_id, header_seq::BIGINT AS header_seq, line_num, item_code, matched_code, normalized_uom,
    TRY_CAST(nullif(regexp_replace(pack_size, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6)) AS pack_size, quantity,
    CASE WHEN quantity > 0 THEN round(cost::DECIMAL(38,10) / quantity, 4) END::DECIMAL(18,4) AS unit_cost,
    CASE WHEN quantity IS NULL OR quantity <= 0 OR cost IS NULL THEN 'excluded'
         WHEN NOT hit THEN 'legacy_unmatched'
         WHEN normalized_uom IN ('g', 'kg', 'ml', 'l') THEN 'conversion_needed'
         WHEN normalized_uom IS NULL THEN 'legacy_unmatched'
         ELSE 'clean' END AS status
FROM u
),
hd AS (
    SELECT clinic_id, header_seq, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date FROM f
    WHERE t = 'header' AND header_seq > 0
)
SELECT po.clinic_id, po.header_seq, po.line_num, coalesce(po.matched_code, po.item_code) AS product_code,
    hd.order_date AS movement_date, 'receipt' AS movement_type, po.quantity, po.unit_cost,
    CASE po.status WHEN 'clean' THEN 'normalized' WHEN 'conversion_needed' THEN 'raw' ELSE 'estimated' END AS confidence
FROM po JOIN hd ON hd.clinic_id = po.clinic_id AND hd.header_seq = po.header_seq
WHERE po.status <> 'excluded'
