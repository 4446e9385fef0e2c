SELECT * FROM ${bronze_backfill} WHERE snapshot_date = DATE '2023-01-01'
