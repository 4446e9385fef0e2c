SELECT
    loan_id,
    snapshot_date,
    count(*) AS row_count,
    count(DISTINCT silver) AS versions,
    min(dpd) AS min_dpd,
    max(dpd) AS max_dpd,
    count(DISTINCT coalesce(dpd >= 30, false)) = 2 AS flags_differ
FROM ${silver_backfill} AS silver
WHERE loan_id IS NOT NULL
GROUP BY loan_id, snapshot_date
HAVING row_count > 1
