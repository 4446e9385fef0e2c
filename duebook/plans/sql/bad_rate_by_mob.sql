SELECT mob, avg(dpd_flag) AS bad_rate FROM ${completed_loans} GROUP BY mob ORDER BY mob
