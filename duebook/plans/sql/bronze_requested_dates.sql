WITH requests AS (
    SELECT request_id, CASE
        WHEN snapshot_arg SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' AND snapshot_arg >= '0001'
        THEN TRY_CAST(snapshot_arg AS DATE)
    END AS snapshot_date
    FROM snapshot_requests
), sizes AS (
    SELECT snapshot_date, count(*) AS size FROM ${silver_typed} GROUP BY snapshot_date
)
SELECT
    request_id,
    snapshot_date IS NOT NULL AS accepted,
    snapshot_date,
    CASE WHEN snapshot_date IS NOT NULL THEN coalesce(size, 0) END AS row_count
FROM requests LEFT JOIN sizes USING (snapshot_date)
