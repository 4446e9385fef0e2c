"""Pass a caller's columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_columns(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in the struct ``given`` and select the working columns next to it."""
    return rows.select(F.struct("*").alias("given"), *working_cols)


def unwrap_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append the results, which replace inputs of the same name."""
    names = [
        name
        for name in rows.schema["given"].dataType.names
        if name.lower() not in result_cols
    ]
    input_cols = (F.col("given")[name].alias(name) for name in names)
    return rows.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )
