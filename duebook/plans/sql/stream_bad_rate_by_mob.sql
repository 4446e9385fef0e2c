SELECT
    mob,
    count(*) AS row_count,
    count(*) FILTER (dpd_flag = 1) AS bad_rows,
    avg(dpd_flag) AS bad_rate
FROM ${completed_loans}
GROUP BY mob
