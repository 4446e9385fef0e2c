WITH lags AS (
    SELECT snapshot_date, loan_id, CAST(changed_at::DATE - snapshot_date AS INTEGER) AS days
    FROM ${silver_changes}
    WHERE snapshot_date IN ${backfill_dates}
)
SELECT
    snapshot_date,
    count(*) AS change_count,
    count(DISTINCT loan_id) AS loans,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_lag,
    max(days) AS max_lag
FROM lags
GROUP BY snapshot_date
