"""Data quality checks for source issues that would otherwise pass silently through the layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.dates import month_number, month_start
from duebook.functions.delinquency import is_bad
from duebook.operators.filters import filter_has_loan_id
from duebook.operators.groups import with_group_aggregates
from duebook.operators.histories import previous_month
from duebook.operators.silver import enforce_types, deduplicate_loan_months
from duebook.policy import BAD_DPD, MIN_AMOUNT, STANDARD_LABEL
from duebook.schema import LOAN_COLUMNS, LOAN_MONTH_KEY
from duebook.sources.scratch import materialize


def profile_cells(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable, NaN and valid values per snapshot month and column in one pass."""

    def build_counts_sql(name: str, dtype: str) -> str:
        nan_count = f"count_if(isnan({name}))" if dtype == "float" else "0L"
        return f"""struct(
            '{name}' AS column_name,
            count(*) - count({name}_text) AS missing_cells,
            count({name}_text) - count({name}) AS unreadable_cells,
            {nan_count} AS nan_cells,
            count({name}) - {nan_count} AS good_cells
        )"""

    typed_df = enforce_types(
        raw_df.withColumns({f"{n}_text": cells.text(n) for n in LOAN_COLUMNS})
    )
    column_counts = F.array(
        *(F.expr(build_counts_sql(name, dtype)) for name, dtype in LOAN_COLUMNS.items())
    )
    monthly_df = typed_df.groupBy(month_start("snapshot_date").alias("month")).agg(
        column_counts.alias("cells")
    )
    year_month_sql = "coalesce(left(string(month), 7), 'none')"
    return monthly_df.selectExpr(f"{year_month_sql} AS snapshot_month", "inline(cells)")


def repeated_loan_months(silver_df: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Return loans with multiple rows in a snapshot, and how much the duplicates differ."""
    # The other derived columns are determined by these, so they can't distinguish two versions.
    versions_df = filter_has_loan_id(silver_df).groupBy(*LOAN_COLUMNS, "dpd").count()
    summary_df = versions_df.groupBy(*LOAN_MONTH_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("dpd").alias("min_dpd"),
        F.max("dpd").alias("max_dpd"),
        (F.bool_or(is_bad(threshold)) & ~F.bool_and(is_bad(threshold))).alias(
            "flags_differ"
        ),
    )
    return summary_df.filter("row_count > 1")


def find_history_gaps(silver_df: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each loan's existing snapshots."""
    snapshot_dates = F.sort_array(F.collect_set("snapshot_date")).alias("seen")
    loans_df = filter_has_loan_id(silver_df).groupBy("loan_id").agg(snapshot_dates)
    incomplete_df = loans_df.filter(
        "size(seen) <= months_between(element_at(seen, -1), seen[0])"
    )
    exploded_df = incomplete_df.selectExpr("*", "posexplode(seen) AS (place, earlier)")
    gaps_df = exploded_df.withColumn("later", F.expr("get(seen, place + 1)")).select(
        "loan_id",
        F.add_months("earlier", 1).alias("gap_start"),
        F.add_months("later", -1).alias("gap_end"),
        (month_number("later") - month_number("earlier") - 1).alias("months_missing"),
    )
    return gaps_df.filter("months_missing > 0")


def find_unreconciled_arrears(
    silver_df: DataFrame, tolerance: float = MIN_AMOUNT
) -> DataFrame:
    """Return loan months whose arrears don't match last month's arrears + amount due - amount paid."""
    loan_months_df = deduplicate_loan_months(
        silver_df, "overdue_amt", "due_amt", "paid_amt"
    )
    lagged_df = loan_months_df.withColumn(
        "previous_overdue", previous_month("overdue_amt")
    )
    expected = (
        F.col("previous_overdue").cast("double") + F.col("due_amt") - F.col("paid_amt")
    )
    comparison_df = lagged_df.select(
        *LOAN_MONTH_KEY,
        "previous_overdue",
        "overdue_amt",
        expected.alias("expected_overdue"),
    )
    return comparison_df.filter(
        F.abs(F.col("overdue_amt") - F.col("expected_overdue")) > tolerance
    )


def find_loan_id_variants(
    silver_df: DataFrame, label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Return loan IDs that differ from a more frequent ID only in case, padding or leading zeros.

    IDs are matched exactly everywhere else, so a variant leaves a gap in the loan's history and
    assigns its ``label_rows`` to a nonexistent loan. Frequency ties for the canonical
    ``usual_loan_id`` are broken by preferring no padding, then upper case, then the most leading
    zeros, then code point order.
    """
    by_loan = filter_has_loan_id(silver_df).groupBy("loan_id")
    counts_df = by_loan.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("mob") == label_mob).alias("label_rows"),
    )
    loan_id = F.col("loan_id")
    tie_breakers = (
        loan_id != F.trim(loan_id),
        loan_id.rlike("[a-z]"),
        -F.length(F.trim(loan_id)),
    )
    normalised_df = materialize(counts_df).select(
        "*",
        F.ltrim(cells.ascii_lower(F.trim("loan_id")), F.lit("0")).alias("loose_id"),
        F.struct(-F.col("row_count"), *tie_breakers, "loan_id").alias("preference"),
    )
    with_canonical_df = with_group_aggregates(
        normalised_df, ["loose_id"], "loan_id", {"usual": (F.min, "preference")}
    )
    return with_canonical_df.filter("loan_id != usual.loan_id").selectExpr(
        "loan_id", "usual.loan_id AS usual_loan_id", "row_count", "label_rows"
    )


def find_delivery_mismatches(
    delivered_df: DataFrame,
    extract_df: DataFrame,
    threshold: int = BAD_DPD,
    tolerance: float = MIN_AMOUNT,
) -> DataFrame:
    """Return loan months that differ between the branch deliveries and the central extract.

    Both inputs are silver rows, compared on their maximum arrears and ``dpd``. Branches deliver
    only part of the loan book, so loan months absent from the deliveries are not reported.
    """

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *LOAN_MONTH_KEY, f"overdue_amt AS {prefix}_overdue", f"dpd AS {prefix}_dpd"
        )

    union_df = select_with_prefix(delivered_df, "delivered").unionByName(
        select_with_prefix(extract_df, "extract"), True
    )
    max_exprs = (
        F.max(name).alias(name)
        for name in union_df.columns
        if name not in LOAN_MONTH_KEY
    )
    comparison_df = (
        filter_has_loan_id(union_df).groupBy(*LOAN_MONTH_KEY).agg(*max_exprs)
    )
    flags_differ = is_bad(threshold, "delivered_dpd") != is_bad(
        threshold, "extract_dpd"
    )
    overdue_diff = F.abs(
        F.col("delivered_overdue").cast("double") - F.col("extract_overdue")
    )
    finding = (
        F.when(F.col("extract_overdue").isNull(), "not_in_extract")
        .when(flags_differ, "flags_differ")
        .when(overdue_diff > tolerance, "arrears_differ")
    )
    findings_df = comparison_df.filter("delivered_overdue IS NOT NULL").withColumn(
        "finding", finding
    )
    return findings_df.filter("finding IS NOT NULL")
