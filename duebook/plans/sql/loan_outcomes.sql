WITH months AS ${silver_loan_months}, summaries AS (
    SELECT
        loan_id,
        last(customer_id ORDER BY snapshot_date) AS customer_id,
        min(snapshot_date) AS first_date,
        max(snapshot_date) AS last_date,
        last(mob ORDER BY snapshot_date) AS last_mob,
        last(dpd ORDER BY snapshot_date) AS last_dpd,
        last(balance ORDER BY snapshot_date) AS last_balance,
        max(dpd) AS worst_dpd,
        CAST(count(*) FILTER (dpd >= 30) AS INTEGER) AS bad_months,
        min(snapshot_date) FILTER (dpd >= 30) AS first_bad_date
    FROM months
    GROUP BY loan_id
), calendar AS (
    SELECT
        loan_id,
        unnest(generate_series(first_date, last_date, INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM summaries
), records AS (
    SELECT loan_id, string_agg(CASE
        WHEN mob IS NULL THEN '-'
        WHEN dpd IS NULL THEN '?'
        WHEN dpd = 0 THEN '0'
        ELSE CAST(least(dpd // 30 + 1, 4) AS VARCHAR)
    END, '' ORDER BY snapshot_date) AS dpd_record
    FROM calendar LEFT JOIN months USING (loan_id, snapshot_date)
    GROUP BY loan_id
)
SELECT * FROM summaries JOIN records USING (loan_id)
