WITH distinct_files AS (
    SELECT min(file_id) AS file_id, file_name FROM lms_csv_files GROUP BY file_name, csv_text
), raw AS (
    SELECT * EXCLUDE (file_id, line_no) FROM ${csv_files_read} JOIN distinct_files USING (file_id)
)
SELECT file_name, * EXCLUDE (file_name) FROM ${silver_rows} WHERE day(snapshot_date) = 1
