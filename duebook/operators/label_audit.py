"""Find labels that are incorrect, unreliable or missing due to edge cases in the labelling rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.dates import date_literal, month_number, month_start
from duebook.operators import gold
from duebook.operators.filters import filter_without_pushdown, filter_has_loan_id
from duebook.operators.silver import to_silver
from duebook.policy import MIN_AMOUNT, STANDARD_LABEL, LabelDefinition
from duebook.schema import LOAN_MONTH_KEY


def find_mob_mismatches(
    silver_df: DataFrame, label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Return rows whose month on book differs from the calendar months since the loan started."""
    calendar_mob = month_number("snapshot_date") - month_number("loan_start_date")
    mob_df = silver_df.select(
        "loan_id",
        "loan_start_date",
        "snapshot_date",
        "mob",
        calendar_mob.alias("calendar_mob"),
    )
    mismatches_df = filter_without_pushdown(
        mob_df, F.col("mob") != F.col("calendar_mob")
    )
    return mismatches_df.withColumn(
        "affects_label", F.expr(f"{label_mob} IN (mob, calendar_mob)")
    )


def find_float_precision_errors(bronze_df: DataFrame) -> DataFrame:
    """Return rows where 32-bit floats and exact cents give different missed installment counts."""
    # A value with no non-zero digit means no arrears, so most rows can skip exact parsing.
    overdue_df = bronze_df.filter(F.col("overdue_amt").rlike("[1-9]"))
    cents_columns = {
        "overdue_cents": cells.cents("overdue_amt"),
        "due_cents": cells.cents("due_amt"),
    }
    both_positive = F.expr("overdue_cents > 0 AND due_cents > 0")
    exact_missed = F.when(
        both_positive, F.expr("(overdue_cents + due_cents - 1) div due_cents")
    )
    silver_df = to_silver(overdue_df.withColumns(cents_columns)).withColumn(
        "exact_missed", exact_missed
    )
    return filter_without_pushdown(
        silver_df, F.expr("installments_missed != exact_missed")
    ).select(
        *LOAN_MONTH_KEY,
        "mob",
        "due_amt",
        "overdue_amt",
        "installments_missed",
        "exact_missed",
    )


def doubtful_labels(
    bronze_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return labels that depend on an unknown amount or a day-count edge case, with the reason."""
    overdue = cells.number("overdue_amt", "float")
    silver_df = to_silver(
        bronze_df.withColumn("overdue_unknown", overdue.isNull() | F.isnan(overdue))
    )
    labels_df = gold.labels(
        silver_df, definition, keep=["dpd", "overdue_amt", "overdue_unknown"]
    )
    reason = (
        F.when(F.col("overdue_unknown"), "overdue_unknown")
        .when(F.col("dpd").isNull(), "dpd_null")
        .when(F.col("dpd").isin(28, 29), "short_february")
        .when(
            (F.col("label") == 1) & (F.col("overdue_amt") < MIN_AMOUNT), "tiny_arrears"
        )
    )
    audited_df = labels_df.select(
        "loan_id",
        "customer_id",
        "snapshot_date",
        "dpd",
        "label",
        reason.alias("reason"),
    )
    return filter_without_pushdown(audited_df, F.col("reason").isNotNull())


def find_unlabelled_loans(
    silver_df: DataFrame, dates: Sequence[date], label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Return loans due to reach ``label_mob`` in the date range with no row at that month on book."""
    by_loan = filter_has_loan_id(silver_df).groupBy("loan_id")
    loans_df = by_loan.agg(
        F.add_months(month_start(F.min("loan_start_date")), label_mob).alias(
            "expected_date"
        ),
        F.collect_set("snapshot_date").alias("seen"),
        F.bool_or(F.col("mob") == label_mob).alias("labelled"),
    )
    in_date_range = F.col("expected_date").between(
        date_literal(min(dates)), date_literal(max(dates))
    )
    last_date = F.array_max("seen")
    reason = (
        F.when(F.array_contains("seen", F.col("expected_date")), "other_mob")
        .when(last_date < F.col("expected_date"), "ended_early")
        .otherwise("missing_snapshot")
    )
    return loans_df.filter(in_date_range & ~F.col("labelled")).select(
        "loan_id", "expected_date", last_date.alias("last_date"), reason.alias("reason")
    )
