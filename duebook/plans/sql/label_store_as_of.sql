WITH changes AS (
    SELECT * FROM ${silver_changes} WHERE changed_at < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT loan_id, customer_id, if(dpd >= 30, 1, 0) AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM ${merged_rows}
WHERE mob = 6 AND snapshot_date < DATE '2024-07-01'
