"""Volume and lag metrics for the change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.operators.bronze import select_snapshots, with_snapshot_date


def _booking_day() -> Column:
    """Return the date part of ``changed_at``, as recorded by the source."""
    return F.col("changed_at").cast("date")


def _lag_days() -> Column:
    return F.datediff(_booking_day(), "snapshot_date")


def compute_change_lag_stats(changes: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute each snapshot's change count, loan count and exact quantiles of lag in days.

    The quantiles come from a histogram with one row per day of lag, so no changes are sorted.
    """
    loan_id = cells.text("loan_id").alias("loan_id")
    lag = _lag_days().alias("lag")
    facts = select_snapshots(changes, dates).select(
        "change_id", "snapshot_date", loan_id, lag
    )
    lag_key = ["snapshot_date", "lag"]
    loan_key = ["snapshot_date", "loan_id"]
    counts = (
        facts.distinct().groupingSets([lag_key, loan_key], *lag_key, "loan_id").count()
    )
    # The per-loan grouping set has a null lag, so it collapses to one loan-count row per date.
    histogram = counts.groupBy(*lag_key).agg(
        F.sum(F.when(F.col("lag").isNotNull(), F.col("count"))).alias("count"),
        F.count("loan_id").alias("loans"),
    )
    snapshot_window = Window.partitionBy("snapshot_date")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(snapshot_window.orderBy("lag")),
            "total": F.sum("count").over(snapshot_window),
        }
    )

    def lag_at_decile(decile: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 10 >= F.col("total") * decile, F.col("lag"))
        )

    return cumulative.groupBy("snapshot_date").agg(
        F.sum("count").alias("change_count"),
        F.sum("loans").alias("loans"),
        lag_at_decile(5).alias("median_lag"),
        lag_at_decile(9).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
    )


def extract_change_facts(
    changes: DataFrame, backdated_after_days: int = 31
) -> DataFrame:
    """Return the booking date, delete flag and backdated flag of each delivered change."""
    return with_snapshot_date(changes).select(
        "change_id",
        _booking_day().alias("change_day"),
        "is_deleted",
        (_lag_days() > backdated_after_days).alias("backdated"),
    )


def daily_change_counts(distinct_facts: DataFrame) -> DataFrame:
    """Count changes, deletions and backdated changes per day.

    ``distinct_facts`` is the deduplicated output of :func:`extract_change_facts`.
    """
    return distinct_facts.groupBy("change_day").agg(
        F.count("*").alias("change_count"),
        F.count_if("is_deleted").alias("deletions"),
        F.count_if("backdated").alias("backdated"),
    )
