-- The type, nulls and distinct values of each column of an enclosing table named snapshot.
SELECT column_name, unnest(summary)
FROM (
    SELECT {
        'column_type': replace(
            replace(lower(typeof(any_value(COLUMNS(*)))), 'varchar', 'string'), 'integer', 'int'
        ),
        'row_count': count(*),
        'null_cells': count(*) - count(COLUMNS(*)),
        'distinct_values': count(DISTINCT COLUMNS(*))
    }
    FROM snapshot
) UNPIVOT (summary FOR column_name IN (COLUMNS(*)))
