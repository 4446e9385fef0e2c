SELECT loan_id, customer_id, if(dpd >= 60, 1, 0) AS label, '60dpd_3mob' AS label_def, snapshot_date
FROM ${silver_backfill}
WHERE mob = 3
