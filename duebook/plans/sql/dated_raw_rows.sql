-- The extract as written, with empty text as null and the day that its date cell reads as.
WITH blanked AS (
    SELECT nullif(COLUMNS(*), '') FROM lms_loan_daily
), raw AS (
    SELECT *, blanked AS written FROM blanked
)
SELECT written.*, snapshot_date AS day FROM ${typed_rows}
