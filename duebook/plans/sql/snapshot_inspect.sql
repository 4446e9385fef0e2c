(
    WITH snapshot AS (FROM ${bronze_backfill} WHERE snapshot_date = DATE '2024-12-01')
    SELECT 'bronze' AS layer, * FROM ${column_summary}
) UNION ALL (
    WITH snapshot AS ${silver_snapshot_job}
    SELECT 'silver', * FROM ${column_summary}
)
