WITH paired AS (
    SELECT mob, dpd, unnest((
        SELECT list(DISTINCT dpd_threshold) FROM label_definitions WHERE dpd_threshold IS NOT NULL
    )) AS dpd_threshold
    FROM ${completed_loans}
)
SELECT
    dpd_threshold,
    mob,
    count(*) AS row_count,
    count(*) FILTER (dpd >= dpd_threshold) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM paired
GROUP BY dpd_threshold, mob
