WITH described AS (
    SELECT
        snapshot_date,
        unnest(['tenure_group', 'size_band']) AS attribute,
        unnest([
            tenure, (loan_amt > 0)::INT + (loan_amt >= 5000)::INT + (loan_amt >= 20000)::INT
        ]) AS class
    FROM ${silver_backfill}
    WHERE mob = 6
), monthly AS (
    SELECT snapshot_date, attribute, class, count(*) AS actual FROM described GROUP BY ALL
), early AS (
    SELECT
        unnest((SELECT list(snapshot_date) FROM ${backfill_dates})) AS snapshot_date,
        attribute,
        class,
        count(*) AS baseline
    FROM described
    WHERE described.snapshot_date < DATE '2023-07-01'
    GROUP BY attribute, class
), shares AS (
    SELECT
        *,
        (ifnull(actual, 0) + 0.5) / sum(ifnull(actual, 0) + 0.5) OVER mix AS p,
        (ifnull(baseline, 0) + 0.5) / sum(ifnull(baseline, 0) + 0.5) OVER mix AS q
    FROM monthly FULL JOIN early USING (snapshot_date, attribute, class)
    WINDOW mix AS (PARTITION BY snapshot_date, attribute)
)
SELECT
    snapshot_date,
    attribute,
    CAST(sum(actual) AS BIGINT) AS label_rows,
    CASE WHEN sum(baseline) > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index
FROM shares
GROUP BY snapshot_date, attribute
HAVING label_rows > 0
