SELECT
    snapshot_date,
    count(mob) AS bronze_rows,
    count(mob) AS silver_rows,
    count(*) FILTER (mob = 6) AS gold_rows
FROM ${backfill_dates} LEFT JOIN ${silver_backfill} USING (snapshot_date)
GROUP BY snapshot_date
