WITH earlier AS (
    SELECT loan_id, snapshot_date, max(label) AS old_label
    FROM ${backfill_label_store}
    GROUP BY loan_id, snapshot_date
), later AS (
    SELECT loan_id, snapshot_date, max(label) AS new_label
    FROM ${rerun_restated_snapshots}
    GROUP BY loan_id, snapshot_date
)
SELECT loan_id, snapshot_date, old_label, new_label, CASE
    WHEN old_label IS NULL THEN 'added'
    WHEN new_label IS NULL THEN 'removed'
    WHEN new_label > old_label THEN 'to_bad'
    ELSE 'to_good'
END AS change_kind
FROM earlier FULL JOIN later USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
