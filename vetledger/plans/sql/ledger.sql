WITH landed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY clinic_id, record_num, code, service_date,
                CASE WHEN record_num IS NULL OR code IS NULL OR service_date IS NULL THEN id END
            ORDER BY id) AS rn
        FROM raw_services)
    WHERE rn = 1
),
std AS (
    SELECT clinic_id, id,
        coalesce(try_strptime(service_date, '%Y-%m-%d')::DATE,
                 try_strptime(service_date, '%Y-%m-%d %H:%M:%S')::DATE,
                 try_strptime(service_date, '%m/%d/%Y')::DATE,
                 (created_at AT TIME ZONE 'UTC')::DATE) AS txn_date,
        'R' || trim(record_num) AS txn_id,
        row_number() OVER (PARTITION BY clinic_id, 'R' || trim(record_num) ORDER BY id)::INTEGER AS line_num,
        trim(code) AS service_code,
        coalesce(trim(description), '') AS description,
        coalesce(quantity, 1)::DECIMAL(10,2) AS quantity,
        coalesce(amount, 0)::DECIMAL(10,2) AS amount,
        CASE
            WHEN service_type IS NULL THEN 'other'
            WHEN upper(trim(service_type)) IN ('OV', 'OP') THEN 'exam'
            WHEN upper(trim(service_type)) = 'SX' THEN 'surgery'
            WHEN upper(trim(service_type)) IN ('TX', 'DX') THEN 'dental'
            WHEN upper(trim(service_type)) = 'VX' THEN 'vaccine'
            WHEN upper(trim(service_type)) = 'LAB' THEN 'lab'
            WHEN upper(trim(service_type)) IN ('AI', 'AM', 'AS', 'DM') THEN 'pharmacy'
            WHEN upper(trim(service_type)) = 'AX' THEN 'imaging'
            WHEN upper(trim(service_type)) = 'MX' THEN 'emergency'
            WHEN upper(trim(service_type)) = 'PX' THEN 'boarding'
            WHEN upper(trim(service_type)) = 'RX' THEN 'other'
            ELSE lower(trim(service_type))
        END AS service_type
    FROM landed
    WHERE code IS NOT NULL AND trim(code) <> '' AND record_num IS NOT NULL
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY clinic_id, txn_id, service_code, amount, quantity, txn_date ORDER BY id) AS rn
        FROM std)
    WHERE rn = 1
),
ledger AS (
    SELECT * FROM dedup WHERE NOT (txn_date >= DATE '2019-02-01' AND txn_date < DATE '2019-03-01')
)
