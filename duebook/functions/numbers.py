"""Small numeric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``; null maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def positive_sum(amount_column: str) -> Column:
    """Sum an amount column in double precision, treating credits (negative values) as 0."""
    return F.expr(f"sum(greatest(double({amount_column}), 0))")


def sum_where(condition: Column, count_column: str) -> Column:
    """Sum a count column over the rows matching a condition; 0 if no rows match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_column))), F.lit(0))
