-- The non-empty lines of each delivered file as fields, with the names in the file's header.
WITH files AS (
    SELECT
        file_id,
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM lms_csv_files
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM numbered
    WHERE line <> ''
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS names
    FROM split
    GROUP BY file_id
)
SELECT
    file_id,
    line_no,
    line_no > header_no AS is_data,
    fields,
    [if(strlen(name) = length(name), lower(name), name) FOR name IN names] AS header,
    [name FOR name IN [
        'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
        'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'
    ] IF NOT list_contains(header, name)] AS lacking
FROM split JOIN headers USING (file_id)
