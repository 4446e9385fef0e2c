WITH raw AS (
    SELECT *, lms_loan_restated AS written FROM lms_loan_restated
), landed AS (
    SELECT snapshot_date AS day, unnest(written)
    FROM ${typed_rows}
    WHERE snapshot_date IN ${backfill_dates}
), cells AS (
    SELECT day, column_name, nullif(written, '') AS cell
    FROM landed UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (COLUMNS(* EXCLUDE (day, snapshot_date)))
    )
), typed AS (
    SELECT day AS snapshot_date, column_name, count(cell) AS filled_cells, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')) THEN 'integer'
        WHEN bool_and(regexp_full_match(
            lower(cell),
            '[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan)[[:space:]]*'
        )) THEN 'number'
        WHEN count(cell) = count(*) FILTER (year(TRY_CAST(regexp_extract(
            cell, '^[[:space:]]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|[[:space:]]*$)', 1
        ) AS DATE)) > 0) THEN 'date'
        ELSE 'text'
    END AS found_type
    FROM cells
    GROUP BY day, column_name
)
SELECT
    *,
    found_type <> 'empty' AND coalesce(found_type <> (
        SELECT arg_max(found_type, snapshot_date)
        FROM typed
        WHERE column_name = own.column_name AND snapshot_date < own.snapshot_date
            AND found_type <> 'empty'
    ), false) AS type_changed,
    column_name IN ('branch_code', 'late_fee_amt', 'collector_note')
        AND bool_or(found_type IN ('integer', 'number')) OVER (PARTITION BY column_name)
        AND NOT bool_or(found_type IN ('date', 'text')) OVER (PARTITION BY column_name)
        AS numeric_extra
FROM typed AS own
