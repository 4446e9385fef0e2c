"""Month-over-month analysis of loan histories.

These operators work on deduplicated loan months, so a loan's window or array holds at most one
row per snapshot, regardless of duplicates in the source.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal, month_number
from duebook.functions.delinquency import GONE, bucket_name, bucket_number, is_bad
from duebook.operators.silver import deduplicate_loan_months
from duebook.policy import BAD_DPD, MIN_AMOUNT


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by ascending snapshot date."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def next_month_value() -> Column:
    """Return whether the loan has a row exactly one month later."""
    return (
        F.lead("snapshot_date")
        .over(loan_history_window())
        .eqNullSafe(F.add_months("snapshot_date", 1))
    )


def previous_month_value(column: Column | str) -> Column:
    """Return the column's value for the loan exactly one month later, or null if there is no row."""
    return F.when(next_month_value(), F.lead(column).over(loan_history_window()))


def previous_month(column: Column | str) -> Column:
    """Return the column's value for the loan exactly one month earlier, or null if there is no row."""
    is_consecutive = F.lag("snapshot_date").over(loan_history_window()) == F.add_months(
        "snapshot_date", -1
    )
    return F.when(is_consecutive, F.lag(column).over(loan_history_window()))


def _consecutive_run_id() -> Column:
    """Return a gaps-and-islands ID: month minus row number is constant over consecutive months."""
    return month_number("snapshot_date") - F.row_number().over(loan_history_window())


def count_bucket_transitions(silver_df: DataFrame, last_date: date) -> DataFrame:
    """Count ``loans`` by snapshot date, current ageing bucket and next month's bucket.

    A loan with no row in the next month transitions to ``GONE``. On the last date the next month
    is unknown, so ``to_bucket`` is null.
    """
    loan_months_df = deduplicate_loan_months(silver_df, "dpd").select(
        "snapshot_date",
        bucket_number().alias("now"),
        previous_month_value(bucket_number()).alias("next"),
        next_month_value().alias("stays"),
    )
    counts_df = loan_months_df.groupBy(*loan_months_df.columns).agg(
        F.count("*").alias("loans")
    )
    to_bucket = F.when(F.col("stays"), bucket_name("next")).otherwise(GONE)
    return counts_df.select(
        "snapshot_date",
        bucket_name("now").alias("from_bucket"),
        F.when(F.col("snapshot_date") < date_literal(last_date), to_bucket).alias(
            "to_bucket"
        ),
        "loans",
    )


def roll_rates(silver_df: DataFrame, last_date: date) -> DataFrame:
    """Compute the share of each bucket's loans that transitions to each bucket, per date."""
    transitions_df = count_bucket_transitions(silver_df, last_date).filter(
        F.col("to_bucket").isNotNull()
    )
    bucket_total = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_bucket")
    )
    return transitions_df.withColumn("roll_rate", F.col("loans") / bucket_total)


def delinquency_spells(silver_df: DataFrame, last_date: date) -> DataFrame:
    """Return one row per run of consecutive months in arrears, with its severity and outcome."""
    loan_months_df = deduplicate_loan_months(
        silver_df, "dpd", "overdue_amt"
    ).withColumn("stays", next_month_value())
    overdue_df = loan_months_df.filter("overdue_amt > 0").withColumn(
        "spell", _consecutive_run_id()
    )
    outcome = (
        F.when(F.max("snapshot_date") == date_literal(last_date), "open")
        .when(F.bool_and("stays"), "cured")
        .otherwise("gone")
    )
    spells_df = overdue_df.groupBy("loan_id", "spell").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("*").cast("int").alias("spell_months"),
        F.max("dpd").alias("worst_dpd"),
        F.max("overdue_amt").alias("peak_overdue"),
        outcome.alias("ending"),
    )
    return spells_df.drop("spell")


def arrears_by_due_schedule(
    silver_df: DataFrame, tolerance: float = MIN_AMOUNT
) -> DataFrame:
    """Age each loan month's arrears using the amounts actually billed, alongside its ``dpd``.

    ``dpd`` divides arrears by the current amount due. That fails when nothing is due (e.g. after
    maturity or in a payment holiday) and is inaccurate when installments vary. Payments are applied
    oldest first (FIFO), so arrears consist of the latest installments: ``oldest_unpaid_date`` is the
    latest snapshot from which the cumulative amount due covers the arrears. It is null if the
    loan's consecutive snapshots don't go back that far.

    ``schedule_dpd`` is the number of days since that date, so it is 0 on the day a payment is first
    missed. ``dpd`` counts that day as a full month, so it is a month higher even when both are valid.
    """
    loan_months_df = deduplicate_loan_months(
        silver_df, "mob", "overdue_amt", "dpd", "due_amt"
    )
    run_window = Window.partitionBy("loan_id", "run").orderBy("snapshot_date")
    due_amounts = F.collect_list(F.expr("greatest(double(due_amt), 0)")).over(
        run_window
    )
    billed_df = loan_months_df.withColumn("run", _consecutive_run_id()).withColumn(
        "dues", due_amounts
    )
    unpaid_count = _count_amounts_to_cover(
        F.reverse("dues"), F.col("overdue_amt").cast("double") - tolerance
    )
    overdue_df = billed_df.filter(F.col("overdue_amt") > tolerance).withColumn(
        "unpaid", unpaid_count
    )
    return overdue_df.selectExpr(
        *(name for name in loan_months_df.columns if name != "due_amt"),
        "add_months(snapshot_date, 1 - unpaid) AS oldest_unpaid_date",
        "datediff(snapshot_date, add_months(snapshot_date, 1 - unpaid)) AS schedule_dpd",
    )


def _count_amounts_to_cover(amounts: Column, target: Column) -> Column:
    """Count the leading amounts needed to reach the target; null if their total is too small."""

    def make_accumulator(total: Column, count: Column) -> Column:
        return F.struct(total.alias("total"), count.alias("taken"))

    def merge(acc: Column, amount: Column) -> Column:
        updated = make_accumulator(acc["total"] + amount, acc["taken"] + 1)
        return F.when(acc["total"] < target, updated).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.when(acc["total"] >= target, acc["taken"])

    return F.aggregate(amounts, make_accumulator(F.lit(0.0), F.lit(0)), merge, finish)


def loan_outcomes(silver_df: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Return one row per loan with its latest state, worst state and delinquency history.

    ``dpd_record`` has one character per month: a digit for the ageing bucket (0 for current to 4
    for 90+ days), ``?`` for an unknown ``dpd``, or ``-`` for a month with no row.
    """
    loan_months_df = deduplicate_loan_months(
        silver_df, "customer_id", "mob", "dpd", "balance"
    )
    month = month_number("snapshot_date")
    gap_months = F.coalesce(
        month - F.lag(month).over(loan_history_window()) - 1, F.lit(0)
    )
    bucket_code = F.coalesce(bucket_number().cast("string"), F.lit("?"))
    bad_date = F.when(is_bad(threshold), F.col("snapshot_date"))
    full_window = loan_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_df = loan_months_df.withColumn(
        "marks", F.concat(F.repeat(F.lit("-"), gap_months), bucket_code)
    ).select(
        "loan_id",
        "customer_id",
        F.min("snapshot_date").over(full_window).alias("first_date"),
        F.max("snapshot_date").over(full_window).alias("last_date"),
        F.col("mob").alias("last_mob"),
        F.col("dpd").alias("last_dpd"),
        F.col("balance").alias("last_balance"),
        F.max("dpd").over(full_window).alias("worst_dpd"),
        F.count(bad_date).over(full_window).cast("int").alias("bad_months"),
        F.min(bad_date).over(full_window).alias("first_bad_date"),
        F.collect_list("marks").over(full_window).alias("dpd_record"),
        "snapshot_date",
    )
    latest_df = summary_df.filter(F.col("snapshot_date") == F.col("last_date")).drop(
        "snapshot_date"
    )
    return latest_df.withColumn("dpd_record", F.array_join("dpd_record", ""))
