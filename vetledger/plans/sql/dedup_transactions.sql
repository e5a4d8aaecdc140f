SELECT b.clinic_id, b.n AS lines_before, a.n AS lines_after, b.n - a.n AS removed
FROM (SELECT clinic_id, count(*) AS n FROM std GROUP BY 1) b
JOIN (SELECT clinic_id, count(*) AS n FROM dedup GROUP BY 1) a USING (clinic_id)
