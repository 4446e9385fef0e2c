"""Month-end loan portfolio reports, with each loan counted once per snapshot."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import is_month_start, date_literal
from duebook.functions.delinquency import bucket_name, bucket_number
from duebook.functions.numbers import positive_sum
from duebook.operators.filters import filter_has_customer_id
from duebook.operators.histories import (
    loan_history_window,
    next_month_value,
    previous_month,
)
from duebook.operators.silver import deduplicate_loan_months
from duebook.operators.spine import build_date_spine
from duebook.policy import MIN_AMOUNT

_TOTALS = {
    "total_balance": "balance",
    "total_overdue": "overdue_amt",
    "total_due": "due_amt",
    "total_paid": "paid_amt",
}


def arrears_ageing(silver_df: DataFrame) -> DataFrame:
    """Aggregate loan counts, balances, arrears and collections by snapshot and ageing bucket."""
    loan_months_df = deduplicate_loan_months(silver_df, "dpd", *_TOTALS.values())
    bucket_totals_df = loan_months_df.groupBy(
        "snapshot_date", bucket_number().alias("bucket")
    ).agg(
        F.count("*").alias("loans"),
        *(positive_sum(amount_col).alias(name) for name, amount_col in _TOTALS.items()),
    )
    loan_share = F.col("loans") / F.sum("loans").over(
        Window.partitionBy("snapshot_date")
    )
    return bucket_totals_df.withColumns(
        {"bucket": bucket_name("bucket"), "loan_share": loan_share}
    )


def top_overdue_borrowers(
    silver_df: DataFrame, top: int = 10, min_overdue: float = MIN_AMOUNT
) -> DataFrame:
    """Return the top borrowers by arrears in each snapshot, with their share of total arrears."""
    loan_months_df = deduplicate_loan_months(silver_df, "overdue_amt", "customer_id")
    overdue_df = filter_has_customer_id(loan_months_df).filter(
        F.col("overdue_amt") >= min_overdue
    )
    borrower_keys = ["snapshot_date", "customer_id"]
    totals_df = overdue_df.groupingSets(
        [borrower_keys, ["snapshot_date"]], *borrower_keys
    ).agg(F.count("*").alias("loans"), F.sum("overdue_amt").alias("total_overdue"))
    # Each snapshot's total row has a null customer_id and ranks first. Spark applies the rank
    # limit in each task before the shuffle, so no task sorts an entire snapshot.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.col("customer_id").isNotNull(), F.desc("total_overdue"), "customer_id"
    )
    ranked_df = totals_df.withColumn("place", F.row_number().over(rank_window))
    top_df = ranked_df.filter(F.col("place") <= top + 1).select(
        "snapshot_date",
        (F.col("place") - 1).alias("rank_no"),
        "customer_id",
        "loans",
        "total_overdue",
        (F.col("total_overdue") / F.first("total_overdue").over(rank_window)).alias(
            "overdue_share"
        ),
    )
    return top_df.filter("rank_no > 0")


def book_roll_forward(silver_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Reconcile opening and closing loan counts for each of the consecutive months in ``dates``.

    Closing loans = opening + new + returned - settled - vanished. A loan missing from the next
    snapshot counts as settled only if its last balance and arrears were both non-null and below
    ``MIN_AMOUNT``; otherwise it counts as vanished. A spike in vanished loans flags a truncated
    extract before that month's labels are used.

    Expects the output of ``to_silver_with_nulls``, including all available history to distinguish
    new loans from previously seen ones. Movements are unknown, and therefore null, up to and
    including the first month with data.
    """
    snapshot_date = F.col("snapshot_date")
    is_new = F.row_number().over(loan_history_window()) == 1
    is_paid_off = (F.col("balance") < MIN_AMOUNT) & (F.col("overdue_amt") < MIN_AMOUNT)
    movement_flags = {
        "new_loans": is_new,
        "returned_loans": ~is_new & previous_month("snapshot_date").isNull(),
        "settling": ~next_month_value() & is_paid_off.eqNullSafe(True),
        "vanishing": ~next_month_value() & ~is_paid_off.eqNullSafe(True),
    }
    monthly_df = silver_df.filter(
        is_month_start(snapshot_date) & (snapshot_date <= date_literal(max(dates)))
    )
    by_date = (
        deduplicate_loan_months(monthly_df, "overdue_amt", "balance")
        .withColumns(movement_flags)
        .groupBy(snapshot_date)
    )
    counts_df = by_date.agg(
        F.count("*").alias("loans"),
        *(F.count_if(flag).alias(flag) for flag in movement_flags),
    )

    # From here on there is one row per date.
    opening_month = (min(dates) - timedelta(days=1)).replace(day=1)
    date_spine_df = build_date_spine(silver_df.sparkSession, [opening_month, *dates])
    month_window = Window.orderBy(snapshot_date)
    has_history = F.sum("loans").over(month_window) > F.col("loans")
    movement_counts = {
        "opening_loans": F.lag("loans").over(month_window),
        "new_loans": F.col("new_loans"),
        "returned_loans": F.col("returned_loans"),
        "settled_loans": F.lag("settling").over(month_window),
        "vanished_loans": F.lag("vanishing").over(month_window),
    }
    movement_cols = (
        F.when(has_history, count).alias(name)
        for name, count in movement_counts.items()
    )
    all_months_df = counts_df.join(date_spine_df, "snapshot_date", "full").fillna(0)
    roll_forward_df = all_months_df.select(
        snapshot_date, *movement_cols, F.col("loans").alias("closing_loans")
    )
    return roll_forward_df.filter(snapshot_date > date_literal(opening_month))
