SELECT
    * EXCLUDE (day),
    CASE
        WHEN snapshot_date IS NULL THEN 'missing_date'
        WHEN day IS NULL THEN 'unreadable_date'
        WHEN day < DATE '2023-01-01' OR day > DATE '2024-12-01' THEN 'out_of_range'
        WHEN day(day) <> 1 THEN 'mid_month'
    END AS reason
FROM ${dated_raw_rows}
WHERE reason IS NOT NULL
