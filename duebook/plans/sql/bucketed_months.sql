-- Loan months with their ageing bucket.
SELECT *, CASE
    WHEN dpd IS NULL THEN 'unknown'
    WHEN dpd = 0 THEN 'current'
    WHEN dpd < 30 THEN '1-29'
    WHEN dpd < 60 THEN '30-59'
    WHEN dpd < 90 THEN '60-89'
    ELSE '90+'
END AS bucket
FROM ${silver_loan_months}
