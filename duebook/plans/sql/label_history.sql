WITH entries AS (
    SELECT loan_id, snapshot_date, max(label) AS label
    FROM ${backfill_label_store}
    GROUP BY loan_id, snapshot_date
    UNION ALL BY NAME
    SELECT
        loan_id,
        snapshot_date,
        CASE WHEN mob = 6 AND NOT is_deleted THEN if(dpd >= 30, 1, 0) END AS label,
        change_id,
        changed_at
    FROM ${silver_changes}
    WHERE snapshot_date IN ${backfill_dates}
), alterations AS (
    SELECT *
    FROM entries
    WHERE loan_id IS NOT NULL
    QUALIFY label IS DISTINCT FROM lag(label) OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT
    loan_id,
    snapshot_date,
    CAST(row_number() OVER booked AS INTEGER) AS version_no,
    label,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER booked AS valid_to
FROM alterations
WINDOW booked AS (PARTITION BY loan_id, snapshot_date ORDER BY changed_at NULLS FIRST, change_id)
