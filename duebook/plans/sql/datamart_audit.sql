WITH merged AS (
    SELECT * EXCLUDE (change_id) FROM ${merge_changes_into_silver}
), bronze AS (
    SELECT snapshot_date, 1 AS stored, 1 AS expected FROM ${bronze_backfill}
), silver AS (
    SELECT * EXCLUDE (is_stored), count_if(is_stored) AS stored, count_if(NOT is_stored) AS expected
    FROM (
        SELECT *, true AS is_stored FROM merged
        UNION ALL
        SELECT *, false FROM ${silver_backfill}
    )
    GROUP BY ALL
), gold AS (
    SELECT * EXCLUDE (is_stored), count_if(is_stored) AS stored, count_if(NOT is_stored) AS expected
    FROM (
        SELECT * EXCLUDE (label_def), true AS is_stored FROM ${backfill_label_store}
        UNION ALL
        SELECT loan_id, customer_id, if(dpd >= 30, 1, 0), snapshot_date, false
        FROM merged
        WHERE mob = 6
    )
    GROUP BY ALL
), tallies AS (
    SELECT snapshot_date, 'bronze' AS layer, stored, expected FROM bronze
    UNION ALL
    SELECT snapshot_date, 'silver', stored, expected FROM silver
    UNION ALL
    SELECT snapshot_date, 'gold', stored, expected FROM gold
    UNION ALL
    SELECT snapshot_date, unnest(['bronze', 'silver', 'gold']), 0, 0 FROM ${backfill_dates}
)
SELECT
    snapshot_date,
    layer,
    sum(stored)::BIGINT AS stored_rows,
    sum(expected)::BIGINT AS expected_rows,
    sum(greatest(expected - stored, 0))::BIGINT AS missing_rows,
    sum(greatest(stored - expected, 0))::BIGINT AS surplus_rows,
    bool_and(stored = expected) AS in_step
FROM tallies
GROUP BY snapshot_date, layer
