, m AS (SELECT clinic_id, unnest(members) AS m FROM clinic_setup),
pairs AS (
    SELECT m.user_id AS user_id, clinic_id, bool_or(m.accepted_at IS NOT NULL) AS ok FROM m GROUP BY ALL
),
totals AS (SELECT clinic_id, count(*) AS lines, sum(amount) AS amount FROM ledger GROUP BY 1)
SELECT p.user_id, p.clinic_id, coalesce(t.lines, 0) AS lines, coalesce(t.amount, 0)::DECIMAL(18,2) AS amount
FROM pairs p LEFT JOIN totals t USING (clinic_id) WHERE p.ok
