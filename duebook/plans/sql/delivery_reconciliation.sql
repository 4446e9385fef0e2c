WITH delivered AS (
    SELECT loan_id, snapshot_date, max(overdue_amt) AS delivered_overdue, max(dpd) AS delivered_dpd
    FROM ${stream_csv_files_to_silver}
    WHERE loan_id IS NOT NULL AND snapshot_date IN ${backfill_dates}
    GROUP BY loan_id, snapshot_date
), central AS (
    SELECT loan_id, snapshot_date, max(overdue_amt) AS extract_overdue, max(dpd) AS extract_dpd
    FROM ${silver_backfill}
    GROUP BY loan_id, snapshot_date
)
SELECT *, CASE
    WHEN extract_overdue IS NULL THEN 'not_in_extract'
    WHEN if(delivered_dpd >= 30, 1, 0) <> if(extract_dpd >= 30, 1, 0) THEN 'flags_differ'
    WHEN abs(delivered_overdue::DOUBLE - extract_overdue) > 1 THEN 'arrears_differ'
END AS finding
FROM delivered LEFT JOIN central USING (loan_id, snapshot_date)
WHERE finding IS NOT NULL
