WITH steps AS (
    SELECT
        loan_id,
        snapshot_date AS earlier,
        lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS later
    FROM ${silver_backfill}
    WHERE loan_id IS NOT NULL
)
SELECT
    loan_id,
    CAST(earlier + INTERVAL 1 MONTH AS DATE) AS gap_start,
    CAST(later - INTERVAL 1 MONTH AS DATE) AS gap_end,
    CAST(datediff('month', earlier, later) - 1 AS INTEGER) AS months_missing
FROM steps
WHERE months_missing > 0
