SELECT
    loan_id,
    first(loan_id) OVER (
        PARTITION BY translate(
            ltrim(trim(loan_id, ' '), '0'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        )
        ORDER BY
            count(*) DESC,
            loan_id <> trim(loan_id, ' '),
            regexp_matches(loan_id, '[a-z]'),
            length(trim(loan_id, ' ')) DESC,
            loan_id
    ) AS usual_loan_id,
    count(*) AS row_count,
    count(*) FILTER (mob = 6) AS label_rows
FROM ${silver_backfill}
WHERE loan_id IS NOT NULL
GROUP BY loan_id
QUALIFY loan_id <> usual_loan_id
