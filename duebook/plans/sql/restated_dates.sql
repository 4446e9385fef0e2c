-- The snapshots that are rerun from the restated extract.
SELECT CAST(unnest(['2023-07-01', '2023-10-01', '2024-03-01', '2024-12-01']) AS DATE)
