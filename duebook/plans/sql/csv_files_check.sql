WITH contents AS (
    SELECT
        file_id,
        any_value(lacking) AS lacking,
        any_value(len(header)) AS width,
        count(*) FILTER (is_data) AS lines,
        count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM ${csv_lines}
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN lacking IS NULL THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing_columns,
    CAST(coalesce(lines, 0) AS INTEGER) AS data_lines,
    CASE WHEN verdict = 'ok' THEN CAST(width - 11 AS INTEGER) END AS extra_columns,
    CASE WHEN verdict = 'ok' THEN CAST(ragged AS INTEGER) END AS ragged_lines,
    min(file_id) OVER (PARTITION BY file_name, csv_text) AS first_file_id
FROM lms_csv_files LEFT JOIN contents USING (file_id)
