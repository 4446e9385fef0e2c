SELECT
    loan_id,
    customer_id,
    if(dpd >= dpd_threshold, 1, 0) AS label,
    dpd_threshold || 'dpd_' || label_mob || 'mob' AS label_def,
    snapshot_date
FROM ${silver_backfill} JOIN ${definition_pairs} ON mob = label_mob
