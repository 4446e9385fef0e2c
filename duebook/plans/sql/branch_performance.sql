WITH cohort AS (
    SELECT *, coalesce(dpd >= 30, false) AS is_bad
    FROM ${silver_extra_columns}
    WHERE loan_start_date < DATE '2024-01-01'
), rated AS (
    SELECT *, avg(is_bad::INTEGER) OVER (PARTITION BY mob) AS usual_rate FROM cohort
)
SELECT
    branch_code,
    count(*) AS row_count,
    count(*) FILTER (is_bad) AS bad_rows,
    sum(usual_rate) AS expected_bad_rows,
    bad_rows / nullif(expected_bad_rows, 0) AS bad_ratio,
    count(*) FILTER (installment_num = 10) AS final_rows,
    count(*) FILTER (installment_num = 10 AND is_bad) AS final_bad_rows
FROM rated
GROUP BY branch_code
