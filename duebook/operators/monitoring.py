"""Monitor labelled loans: bad rate over time and by segment, and population drift.

Windows in this module run over monthly or per-segment aggregates, never over loan-level rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import date_array, month_number, snapshot_in
from duebook.functions.delinquency import bad_rate_aggregates
from duebook.functions.numbers import sum_where
from duebook.operators.spine import sum_counts_on_date_spine
from duebook.policy import STANDARD_LABEL, LabelDefinition

# SQL expressions for the segment attributes. Each evaluates to a non-null string.
_SEGMENTS = {
    "tenure_group": "string(tenure)",
    "size_band": """
        CASE
            WHEN loan_amt <= 0 THEN 'none'
            WHEN loan_amt < 5000 THEN 'small'
            WHEN loan_amt < 20000 THEN 'medium'
            ELSE 'large'
        END
    """,
    "start_quarter": """
        coalesce(left(string(loan_start_date), 4) || 'Q' || quarter(loan_start_date), 'none')
    """,
}


def _segment_columns(*names: str) -> list[Column]:
    return [F.expr(_SEGMENTS[name]).alias(name) for name in names]


def bad_rate_by_segment(
    silver_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Compute the bad rate by tenure, size and origination quarter, with ``all`` for subtotals."""
    labelled_df = silver_df.filter(F.col("mob") == definition.mob)
    # Pre-aggregate, because the cube expands each input row into eight.
    segments_df = labelled_df.groupBy(*_segment_columns(*_SEGMENTS)).agg(
        *bad_rate_aggregates(definition.dpd)
    )
    totals_df = segments_df.cube(*_SEGMENTS).agg(
        *(F.sum(n).alias(n) for n in ("row_count", "bad_rows"))
    )
    rates_df = totals_df.withColumn("bad_rate", F.col("bad_rows") / F.col("row_count"))
    return rates_df.fillna("all", list(_SEGMENTS))


def label_rate_trend(labels_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute label volume and the current, rolling three-month and year-ago bad rates per date."""
    counts_df = labels_df.groupBy("snapshot_date").agg(
        F.count("*").alias("label_rows"), F.sum("label").alias("bad_rows")
    )
    month_window = Window.orderBy(month_number("snapshot_date"))

    def compute_rate(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.try_divide(
            F.sum("bad_rows").over(frame), F.sum("label_rows").over(frame)
        )

    return sum_counts_on_date_spine(counts_df, dates).withColumns(
        {
            "bad_rate": compute_rate(0, 0),
            "bad_rate_3m": compute_rate(-2, 0),
            "bad_rate_year_ago": compute_rate(-12, -12),
        }
    )


def population_drift(
    silver_df: DataFrame,
    dates: Sequence[date],
    label_mob: int = STANDARD_LABEL.mob,
    baseline_months: int = 6,
) -> DataFrame:
    """Compute the population stability index (PSI) of labelled loans' tenure and size per date.

    The baseline is the first ``baseline_months`` dates. A bad rate change driven by portfolio mix
    doesn't indicate a change in borrower behaviour. PSI is commonly read as stable below 0.1 and
    shifted above 0.25. Counts are smoothed by adding 0.5 so that it stays finite when a class is
    missing on one side. PSI is null if the baseline has no labels.
    """
    attributes = ["tenure_group", "size_band"]
    labelled_df = silver_df.filter(F.col("mob") == label_mob)
    counts_df = labelled_df.groupBy(
        "snapshot_date", *_segment_columns(*attributes)
    ).count()
    unpivoted_df = counts_df.unpivot(
        ["snapshot_date", "count"], attributes, "attribute", "class"
    )

    in_baseline = snapshot_in(sorted(dates)[:baseline_months])
    comparison_dates = F.when(in_baseline, date_array(dates)).otherwise(
        F.array("snapshot_date")
    )
    exploded_df = unpivoted_df.withColumn("day", F.explode(comparison_dates))
    comparison_df = exploded_df.groupBy("day", "attribute", "class").agg(
        sum_where(F.col("snapshot_date") == F.col("day"), "count").alias("actual"),
        sum_where(in_baseline, "count").alias("baseline"),
    )

    def compute_share(count_column: str) -> Column:
        smoothed = F.col(count_column) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("day", "attribute"))

    actual = compute_share("actual")
    baseline = compute_share("baseline")
    psi_terms_df = comparison_df.withColumn(
        "term", (actual - baseline) * F.log(actual / baseline)
    )
    drift_df = psi_terms_df.groupBy(
        F.col("day").alias("snapshot_date"), "attribute"
    ).agg(
        F.sum("actual").alias("label_rows"),
        F.when(F.sum("baseline") > 0, F.sum("term")).alias("stability_index"),
    )
    return drift_df.filter("label_rows > 0")
