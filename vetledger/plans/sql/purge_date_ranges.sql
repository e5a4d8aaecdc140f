SELECT clinic_id, count(*) AS lines_before,
    count(*) FILTER (WHERE txn_date >= DATE '2019-02-01' AND txn_date < DATE '2019-03-01') AS lines_removed,
    count(*) FILTER (WHERE NOT (txn_date >= DATE '2019-02-01' AND txn_date < DATE '2019-03-01')) AS lines_after
FROM dedup GROUP BY clinic_id
