WITH months AS (
    SELECT snapshot_date, count(label) AS label_rows, count(*) FILTER (label = 1) AS bad_rows
    FROM ${backfill_dates} LEFT JOIN ${backfill_label_store} USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    *,
    bad_rows / nullif(label_rows, 0) AS bad_rate,
    sum(bad_rows) OVER recent / nullif(sum(label_rows) OVER recent, 0) AS bad_rate_3m,
    lag(bad_rows / nullif(label_rows, 0), 12) OVER (ORDER BY snapshot_date) AS bad_rate_year_ago
FROM months
WINDOW recent AS (ORDER BY snapshot_date ROWS 2 PRECEDING)
