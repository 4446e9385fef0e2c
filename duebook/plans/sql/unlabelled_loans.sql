WITH expecting AS (
    SELECT loan_id, snapshot_date, mob, CAST(
        date_trunc('month', min(loan_start_date) OVER (PARTITION BY loan_id)) + INTERVAL 6 MONTH
        AS DATE
    ) AS expected_date
    FROM ${silver_backfill}
    WHERE loan_id IS NOT NULL
)
SELECT
    loan_id,
    expected_date,
    max(snapshot_date) AS last_date,
    CASE
        WHEN bool_or(snapshot_date = expected_date) THEN 'other_mob'
        WHEN last_date < expected_date THEN 'ended_early'
        ELSE 'missing_snapshot'
    END AS reason
FROM expecting
WHERE expected_date IN ${backfill_dates}
GROUP BY loan_id, expected_date
HAVING NOT bool_or(mob = 6)
