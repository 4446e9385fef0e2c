SELECT * FROM ${silver_backfill} WHERE snapshot_date = DATE '2024-12-01'
