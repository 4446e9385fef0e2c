"""Date expressions that are independent of time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sql(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{day.isoformat()}'"


def date_literal(day: date) -> Column:
    """Return a date literal column."""
    return F.expr(date_sql(day))


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of the given dates."""
    return F.expr(f"CAST(array({', '.join(map(date_sql, dates))}) AS array<date>)")


def snapshot_in(dates: Iterable[date]) -> Column:
    """Return whether the date-typed ``snapshot_date`` column is one of the given dates."""
    dates_sql = ", ".join(map(date_sql, dates))
    return F.expr(f"snapshot_date IN ({dates_sql})") if dates_sql else F.lit(False)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def is_month_start(day: Column | str) -> Column:
    """Return whether the date is the first day of its month."""
    return F.dayofmonth(day) == 1


def month_number(day: Column | str) -> Column:
    """Return months since January of year 1, for computing calendar month differences."""
    return F.year(day) * 12 + F.month(day) - 13
