"""Bad-rate curves by month on book.

Each report first aggregates the rows to counts. Window functions then run only over those
aggregates, whose size depends on the date range and the loan terms, not on the portfolio size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal, month_number, month_start
from duebook.functions.delinquency import bad_rate_aggregates, bad_flag, is_bad
from duebook.functions.numbers import positive_sum, sum_where
from duebook.operators.filters import filter_completed_loans, filter_has_loan_id
from duebook.operators.groups import with_group_aggregates
from duebook.policy import BAD_DPD, COHORT_CUTOFF, FINAL_INSTALLMENT
from duebook.schema import quoted
from duebook.sources.scratch import materialize


def build_flagged_cohort(
    silver: DataFrame, threshold: int = BAD_DPD, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Return the rows of completed loans with ``dpd_flag``: 1 at or above the threshold, else 0."""
    return filter_completed_loans(silver, cutoff).withColumn(
        "dpd_flag", bad_flag(threshold)
    )


def actual_bads(
    silver: DataFrame,
    threshold: int = BAD_DPD,
    cutoff: date = COHORT_CUTOFF,
    final_installment: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Return completed loans at their final installment, flagged as bad or good."""
    final_rows = silver.filter(F.col("installment_num") == final_installment)
    return build_flagged_cohort(final_rows, threshold, cutoff)


def bad_counts_by_mob(
    silver: DataFrame, threshold: int = BAD_DPD, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Compute the row count, bad row count and bad rate of completed loans per month on book.

    Supports streaming.
    """
    return (
        filter_completed_loans(silver, cutoff)
        .groupBy("mob")
        .agg(*bad_rate_aggregates(threshold))
    )


def bad_rate_by_mob(
    silver: DataFrame, threshold: int = BAD_DPD, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Return the bad-rate curve of completed loans, in ascending order of month on book."""
    return (
        bad_counts_by_mob(silver, threshold, cutoff)
        .select("mob", "bad_rate")
        .orderBy("mob")
    )


def bad_rate_by_threshold(
    silver: DataFrame, thresholds: Sequence[int], cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Compute the bad-rate curve for each threshold from a single histogram of days past due."""
    histogram = filter_completed_loans(silver, cutoff).groupBy("mob", "dpd").count()
    dpd_threshold = F.explode(F.lit(sorted(set(thresholds))).cast("array<int>"))
    exploded = histogram.withColumn("dpd_threshold", dpd_threshold)
    counts = exploded.groupBy("dpd_threshold", "mob").agg(
        F.sum("count").alias("row_count"),
        sum_where(is_bad("dpd_threshold"), "count").alias("bad_rows"),
    )
    return counts.withColumn("bad_rate", F.col("bad_rows") / F.col("row_count"))


def age_adjusted_performance(
    silver: DataFrame,
    group_column: str,
    threshold: int = BAD_DPD,
    cutoff: date = COHORT_CUTOFF,
    final_installment: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Compare groups of completed loans, such as branches, adjusting for loan age.

    ``expected_bad_rows`` applies the whole cohort's bad rate for each month on book to the group's
    rows, so a ``bad_ratio`` above 1 means worse than expected. Null keys form their own group.
    """
    is_bad_row = F.col("dpd_flag") == 1
    is_final = F.col("installment_num") == final_installment
    counts = {
        "row_count": F.count("*"),
        "bad_rows": F.count_if(is_bad_row),
        "final_rows": F.count_if(is_final),
        "final_bad_rows": F.count_if(is_final & is_bad_row),
    }
    by_key_and_mob = build_flagged_cohort(silver, threshold, cutoff).groupBy(
        F.col(quoted(group_column)).alias("key"), "mob"
    )
    group_counts = materialize(
        by_key_and_mob.agg(*(count.alias(name) for name, count in counts.items()))
    )
    mob_aggregates = {"all_bad": (F.sum, "bad_rows"), "all_rows": (F.sum, "row_count")}
    by_key = with_group_aggregates(
        group_counts, ["mob"], "key", mob_aggregates
    ).groupBy("key")
    expected = F.expr("sum(row_count * (all_bad / all_rows)) AS expected_bad_rows")
    totals = by_key.agg(*(F.sum(name).alias(name) for name in counts), expected)
    return totals.select(
        F.col("key").alias(group_column),
        "row_count",
        "bad_rows",
        "expected_bad_rows",
        F.try_divide("bad_rows", "expected_bad_rows").alias("bad_ratio"),
        "final_rows",
        "final_bad_rows",
    )


def vintage_curves(silver: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Compute the bad rate per origination month and month on book, by row count and by balance."""
    with_start_date = silver.filter("loan_start_date IS NOT NULL")
    with_bad_balance = with_start_date.withColumn(
        "bad_balance", F.when(is_bad(threshold), F.col("balance"))
    )
    balance_share = F.try_divide(positive_sum("bad_balance"), positive_sum("balance"))
    return with_bad_balance.groupBy(
        month_start("loan_start_date").alias("vintage"), "mob"
    ).agg(*bad_rate_aggregates(threshold), balance_share.alias("bad_balance_share"))


def _first_bad_mob(threshold: int) -> Column:
    return F.min(F.when(is_bad(threshold), F.col("mob")))


def ever_bad_curves(
    silver: DataFrame, dates: Sequence[date], threshold: int = BAD_DPD
) -> DataFrame:
    """Compute the cumulative ever-bad rate by month on book for vintages in the date range."""
    start_date = date_literal(min(dates))
    end_date = date_literal(max(dates))
    by_loan = filter_has_loan_id(silver).groupBy("loan_id")
    loans = by_loan.agg(
        month_start(F.min("loan_start_date")).alias("vintage"),
        _first_bad_mob(threshold).alias("first_bad_mob"),
    )
    in_range = loans.filter(F.col("vintage").between(start_date, end_date))
    histogram = in_range.groupBy("vintage", "first_bad_mob").count()
    mobs = F.sequence(F.lit(0), month_number(end_date) - month_number("vintage"))
    exploded = histogram.withColumn("mob", F.explode(mobs))
    curves = exploded.groupBy("vintage", "mob").agg(
        F.sum("count").alias("loans"),
        sum_where(F.col("first_bad_mob") <= F.col("mob"), "count").alias(
            "ever_bad_loans"
        ),
    )
    return curves.withColumn("ever_bad_rate", F.col("ever_bad_loans") / F.col("loans"))


def survival_curve(silver: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Compute the Kaplan-Meier curve of loans staying good, with late entry and right censoring."""
    first_bad_mob = _first_bad_mob(threshold)
    by_loan = filter_has_loan_id(silver).filter("mob >= 1").groupBy("loan_id")
    loans = by_loan.agg(
        F.min("mob").alias("entered"),
        first_bad_mob.alias("went_bad"),
        F.when(first_bad_mob.isNull(), F.max("mob")).alias("censored"),
    )
    event_types = ["entered", "went_bad", "censored"]
    events = loans.unpivot([], event_types, "kind", "mob").filter("mob IS NOT NULL")
    counts = events.groupBy("mob").agg(
        *(F.count_if(F.col("kind") == t).alias(t) for t in event_types)
    )

    cumulative_window = Window.orderBy("mob")
    exits = F.col("went_bad") + F.col("censored")
    at_risk = F.sum(F.col("entered") - exits).over(cumulative_window) + exits
    risk_table = counts.select(
        "mob", at_risk.alias("at_risk"), "went_bad", "censored"
    ).filter(exits > 0)
    hazards = risk_table.withColumn("hazard", F.col("went_bad") / F.col("at_risk"))
    return hazards.withColumn(
        "survival", F.product(1 - F.col("hazard")).over(cumulative_window)
    )
