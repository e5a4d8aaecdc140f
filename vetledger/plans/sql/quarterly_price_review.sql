-- uses: stale_price_review pricing_health_report
SELECT s.clinic_id, h.review_id,
    row_number() OVER (PARTITION BY s.clinic_id ORDER BY s.annual_uplift DESC, s.service_code, s.description)::INTEGER
        AS position,
    s.service_code, s.description, s.price_old, s.price_new, s.annual_uplift
FROM stale_price_review s JOIN pricing_health_report h ON h.clinic_id = s.clinic_id
