SELECT * EXCLUDE (snapshot_date, day), day AS snapshot_date
FROM ${dated_raw_rows}
WHERE day IN ${backfill_dates}
