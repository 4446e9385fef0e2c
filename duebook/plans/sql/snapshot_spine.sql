WITH months AS (
    SELECT backfill_id, unnest(generate_series(
        date_trunc('month', TRY_CAST(start_arg AS DATE)),
        TRY_CAST(end_arg AS DATE),
        INTERVAL 1 MONTH
    )) AS day
    FROM backfill_requests
    WHERE start_arg SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' AND start_arg >= '0001'
        AND end_arg SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'
)
SELECT
    backfill_id,
    CAST(day AS DATE) AS snapshot_date,
    CAST(row_number() OVER (PARTITION BY backfill_id ORDER BY day) AS INTEGER) AS date_no
FROM months
