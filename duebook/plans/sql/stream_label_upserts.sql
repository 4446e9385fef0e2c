SELECT
    loan_id,
    customer_id,
    if(dpd >= 30, 1, 0) AS label,
    '30dpd_6mob' AS label_def,
    snapshot_date,
    change_id
FROM ${merge_changes_into_silver}
WHERE mob = 6
