-- Silver after the changes in an enclosing table named changes.
WITH winners AS (
    SELECT *
    FROM changes
    WHERE loan_id IS NOT NULL AND snapshot_date IN ${backfill_dates}
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT * FROM ${silver_backfill} ANTI JOIN winners USING (loan_id, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM winners WHERE NOT is_deleted
