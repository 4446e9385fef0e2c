"""Cast raw loan rows, derive delinquency columns, and deduplicate to one row per loan month."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells, delinquency
from duebook.operators.bronze import select_snapshots
from duebook.operators.filters import filter_has_loan_id
from duebook.policy import NUMERIC_EXTRAS
from duebook.schema import LOAN_COLUMNS, LOAN_MONTH_KEY, SILVER_COLUMNS, quoted
from duebook.sources.extract import conform_columns

# Deduplication keeps the row that sorts highest by these columns for each loan and snapshot.
_DEDUP_ORDER_COLUMNS = (
    "dpd",
    "overdue_amt",
    "customer_id",
    "loan_start_date",
    "tenure",
    "installment_num",
    "mob",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "balance",
    "installments_missed",
    "first_missed_date",
)


def enforce_types(
    raw_df: DataFrame, numeric_extras: Collection[str] = NUMERIC_EXTRAS
) -> DataFrame:
    """Cast each string column to its declared type, setting unparseable values to null.

    Extra columns are kept, and cast to double if listed in ``numeric_extras``. Non-string columns
    pass through unchanged. A missing declared column raises an error.
    """
    conformed_df = conform_columns(raw_df)
    target_types = {**dict.fromkeys(numeric_extras, "double"), **LOAN_COLUMNS}
    text_columns = [name for name, dtype in conformed_df.dtypes if dtype == "string"]
    return conformed_df.withColumns(
        {n: cells.typed(n, target_types.get(n, "string")) for n in text_columns}
    )


def add_delinquency(typed_df: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd`` to typed rows.

    Nulls and NaNs in all numeric columns are filled with 0 after counting missed installments and
    before deriving the dates, so arrears with an unknown due amount get a null ``dpd``, not 0.
    """
    missed = delinquency.installments_missed()
    return (
        typed_df.withColumns(
            {"mob": F.col("installment_num"), "installments_missed": missed}
        )
        .fillna(0)
        .withColumn("first_missed_date", delinquency.first_missed_date())
        .withColumn("dpd", delinquency.days_past_due())
    )


def to_silver(
    raw_df: DataFrame, numeric_extras: Collection[str] = NUMERIC_EXTRAS
) -> DataFrame:
    """Convert each raw or bronze row to a silver row, using a projection with no shuffle."""
    return add_delinquency(enforce_types(raw_df, numeric_extras))


def to_silver_with_nulls(
    raw_df: DataFrame, numeric_extras: Collection[str] = NUMERIC_EXTRAS
) -> DataFrame:
    """Convert to silver rows, leaving missing numeric values as null instead of 0.

    The four derived columns match ``to_silver``, so filling the nulls gives standard silver rows.
    """
    typed_df = enforce_types(raw_df, numeric_extras)
    float_types = {
        name: dtype for name, dtype in typed_df.dtypes if dtype in ("float", "double")
    }
    nan_to_null = {
        name: F.expr(f"nanvl({quoted(name)}, {dtype}(NULL))")
        for name, dtype in float_types.items()
    }
    counts = {
        "mob": "installment_num",
        "installments_missed": delinquency.installments_missed(),
    }
    return (
        typed_df.withColumns(nan_to_null)
        .withColumns(
            {name: F.coalesce(count, F.lit(0)) for name, count in counts.items()}
        )
        .withColumn("first_missed_date", delinquency.first_missed_date())
        .withColumn("dpd", delinquency.days_past_due())
    )


def build_silver_snapshots(
    raw_df: DataFrame,
    dates: Sequence[date],
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> DataFrame:
    """Filter raw rows to the given snapshot dates and convert them directly to silver."""
    return to_silver(select_snapshots(raw_df, dates), numeric_extras)


def deduplicate_loan_months(silver_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per loan and snapshot, keeping the most delinquent.

    Pass the columns needed, or none to get them all. Tie-breakers after the last requested column
    can't affect the result, so they are neither read nor shuffled.
    """
    output_columns = [*LOAN_MONTH_KEY, *columns] if columns else list(SILVER_COLUMNS)
    num_sort_keys = (
        max(
            _DEDUP_ORDER_COLUMNS.index(name)
            for name in output_columns
            if name not in LOAN_MONTH_KEY
        )
        + 1
    )
    by_loan_month = filter_has_loan_id(silver_df).groupBy(*LOAN_MONTH_KEY)
    if num_sort_keys == 1:
        # A numeric column can use hash aggregation, whereas a struct forces sort aggregation.
        return by_loan_month.agg(F.max("dpd").alias("dpd"))
    deduplicated_df = by_loan_month.agg(
        F.max(F.struct(*_DEDUP_ORDER_COLUMNS[:num_sort_keys])).alias("worst")
    )
    return deduplicated_df.select(
        *(
            name if name in LOAN_MONTH_KEY else f"worst.{name}"
            for name in output_columns
        )
    )
