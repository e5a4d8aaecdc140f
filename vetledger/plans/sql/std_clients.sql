, c AS (
    SELECT clinic_id, 'C' || trim(record_num) AS client_id, id, trim(first_name) AS first_name,
        trim(last_name) AS last_name, trim(city) AS city, postal_code, coalesce(phone, phone2) AS phone,
        province AS raw_province,
        CASE WHEN province IS NULL THEN ''
             WHEN upper(trim(province)) IN ('ALBERTA', 'AB') THEN 'AB'
             WHEN upper(trim(province)) IN ('BRITISH COLUMBIA', 'BC') THEN 'BC'
             WHEN upper(trim(province)) IN ('SASKATCHEWAN', 'SK') THEN 'SK'
             WHEN upper(trim(province)) IN ('MANITOBA', 'MB') THEN 'MB'
             WHEN upper(trim(province)) IN ('ONTARIO', 'ON') THEN 'ON'
             WHEN upper(trim(province)) IN ('QUEBEC', 'QUÉBEC', 'QC') THEN 'QC'
             WHEN upper(trim(province)) IN ('NEW BRUNSWICK', 'NB') THEN 'NB'
             WHEN upper(trim(province)) IN ('NOVA SCOTIA', 'NS') THEN 'NS'
             WHEN upper(trim(province)) IN ('PRINCE EDWARD ISLAND', 'PE', 'PEI') THEN 'PE'
             WHEN upper(trim(province)) IN ('NEWFOUNDLAND', 'NEWFOUNDLAND AND LABRADOR', 'NL') THEN 'NL'
             WHEN upper(trim(province)) IN ('NORTHWEST TERRITORIES', 'NT') THEN 'NT'
             WHEN upper(trim(province)) IN ('YUKON', 'YT') THEN 'YT'
             WHEN upper(trim(province)) IN ('NUNAVUT', 'NU') THEN 'NU'
             ELSE upper(province) END AS province
    FROM raw_clients WHERE record_num IS NOT NULL
)
SELECT clinic_id, client_id,
    coalesce(arg_max(first_name, id) FILTER (WHERE first_name <> ''), first(first_name ORDER BY id)) AS first_name,
    coalesce(arg_max(last_name, id) FILTER (WHERE last_name <> ''), first(last_name ORDER BY id)) AS last_name,
    coalesce(arg_max(city, id) FILTER (WHERE city <> ''), first(city ORDER BY id)) AS city,
    coalesce(arg_max(province, id) FILTER (WHERE trim(raw_province) <> ''), first(province ORDER BY id)) AS province,
    first(postal_code ORDER BY id) AS postal_code,
    coalesce(arg_max(phone, id) FILTER (WHERE trim(phone) <> ''), first(phone ORDER BY id)) AS phone,
    DATE '2025-07-01' AS first_visit
FROM c GROUP BY ALL
