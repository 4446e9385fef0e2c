WITH months AS ${silver_loan_months}, owing AS (
    SELECT *, snapshot_date IS DISTINCT FROM lag(snapshot_date) OVER (
        PARTITION BY loan_id ORDER BY snapshot_date
    ) + INTERVAL 1 MONTH AS opens
    FROM months
    WHERE overdue_amt > 0
), started AS (
    SELECT *, max(snapshot_date) FILTER (opens) OVER (
        PARTITION BY loan_id ORDER BY snapshot_date
    ) AS first_date
    FROM owing
), spells AS (
    SELECT
        loan_id,
        first_date,
        max(snapshot_date) AS last_date,
        CAST(count(*) AS INTEGER) AS spell_months,
        max(dpd) AS worst_dpd,
        max(overdue_amt) AS peak_overdue
    FROM started
    GROUP BY loan_id, first_date
)
SELECT spells.*, CASE
    WHEN last_date = DATE '2024-12-01' THEN 'open'
    WHEN months.loan_id IS NOT NULL THEN 'cured'
    ELSE 'gone'
END AS ending
FROM spells LEFT JOIN months
    ON months.loan_id = spells.loan_id AND months.snapshot_date = last_date + INTERVAL 1 MONTH
