, f AS (
    SELECT *, lower(trim(record_type)) AS t,
        sum(CASE WHEN lower(trim(record_type)) = 'header' THEN 1 ELSE 0 END) OVER (
            PARTITION BY clinic_id ORDER BY record_num NULLS FIRST, lower(trim(record_type)) NULLS FIRST,
                coalesce(item_code, ''), id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_seq,
        row_number() OVER (PARTITION BY clinic_id ORDER BY record_num NULLS FIRST, lower(trim(record_type)) NULLS FIRST,
                coalesce(item_code, ''), id) AS pos
    FROM po_feed WHERE record_num IS NOT NULL
),
heads AS (
    SELECT clinic_id, header_seq, coalesce(nullif(trim(po_number), ''), record_num::VARCHAR) AS order_id,
        try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date, nullif(trim(vendor_code), '') AS vendor
    FROM f WHERE t = 'header' AND header_seq > 0
),
kept AS (SELECT * FROM heads WHERE order_date >= DATE '2019-01-01' AND order_date < DATE '2025-07-01'),
lines AS (
    SELECT clinic_id, header_seq, count(*) AS line_count,
        round(sum(coalesce(cost, 0)), 2)::DECIMAL(18,2) AS total_cost,
        list({'item_code': item_code, 'quantity': quantity, 'cost': cost} ORDER BY pos) AS items
    FROM f WHERE t = 'line_item' AND header_seq > 0 GROUP BY ALL
)
SELECT k.clinic_id, k.header_seq::BIGINT AS header_seq, k.order_id, k.order_date, k.vendor,
    coalesce(l.line_count, 0) AS line_count, l.total_cost, coalesce(l.items, []) AS items
FROM kept k LEFT JOIN lines l USING (clinic_id, header_seq)
