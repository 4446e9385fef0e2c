WITH fees AS (
    SELECT *, TRY_CAST(regexp_extract(
        lower(late_fee_amt),
        '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)[[:space:]]*$',
        1
    ) AS DOUBLE) AS fee
    FROM lms_loan_restated
), raw AS (
    SELECT * EXCLUDE (fee) REPLACE (
        nullif(branch_code, '') AS branch_code,
        coalesce(fee, 0) AS late_fee_amt,
        nullif(collector_note, '') AS collector_note
    )
    FROM fees
)
SELECT * FROM ${silver_rows} WHERE snapshot_date IN ${backfill_dates}
