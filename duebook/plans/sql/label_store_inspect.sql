SELECT
    CAST(row_number() OVER (
        ORDER BY loan_id NULLS LAST, customer_id NULLS LAST, label, label_def, snapshot_date
    ) AS INTEGER) AS preview_no,
    *,
    count(*) OVER () AS store_rows
FROM ${backfill_label_store}
QUALIFY preview_no <= 20
