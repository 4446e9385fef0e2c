"""Select the raw rows for given snapshot dates, and report the excluded rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.dates import date_literal, snapshot_in
from duebook.schema import LOAN_COLUMNS
from duebook.sources.extract import conform_columns

_MAX_PUSHDOWN_PATTERNS = 8


def with_snapshot_date(raw: DataFrame) -> DataFrame:
    """Parse ``snapshot_date`` as a date, leaving all other columns unchanged."""
    return raw.withColumn("snapshot_date", cells.day("snapshot_date"))


def select_snapshots(raw: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return bronze rows whose parsed ``snapshot_date`` exactly matches one of the dates."""
    return with_snapshot_date(
        conform_columns(raw).filter(_build_date_pushdown_filter(dates))
    ).filter(snapshot_in(dates))


def _build_date_pushdown_filter(dates: Sequence[date]) -> Column:
    """Build a substring filter that matches the dates in any supported format.

    A filter on the parsed date can't be pushed down to the scan. This one can, and lets Parquet
    skip row groups whose dictionary contains none of the months or years.
    """
    months = {
        f"{day.year:04}-{day.month:0{width}}-" for day in dates for width in (1, 2)
    }
    years = {f"{day.year:04}-" for day in dates}
    for patterns in (months, years):
        if 0 < len(patterns) <= _MAX_PUSHDOWN_PATTERNS:
            return reduce(
                or_,
                (
                    F.col("snapshot_date").contains(pattern)
                    for pattern in sorted(patterns)
                ),
            )
    return F.lit(True)


def find_excluded_rows(raw: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the raw rows that a backfill of consecutive months drops, each with a ``reason``."""
    snapshot_date = F.col("snapshot_date")
    reason = (
        F.when(cells.text("date_cell").isNull(), "missing_date")
        .when(snapshot_date.isNull(), "unreadable_date")
        .when(
            ~snapshot_date.between(date_literal(min(dates)), date_literal(max(dates))),
            "out_of_range",
        )
        .otherwise("mid_month")
    )
    parsed = with_snapshot_date(
        conform_columns(raw).select(*LOAN_COLUMNS, snapshot_date.alias("date_cell"))
    )
    excluded = parsed.filter(~snapshot_in(dates).eqNullSafe(True))
    with_raw_date = excluded.withColumns(
        {"reason": reason, "snapshot_date": F.col("date_cell")}
    )
    return with_raw_date.select(
        *(cells.text(name).alias(name) for name in LOAN_COLUMNS), "reason"
    )
