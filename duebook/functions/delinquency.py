"""Delinquency measures and bad-loan flags, computed from silver columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.policy import BAD_DPD

# Inclusive lower bound of each ageing bucket, in days past due.
BUCKET_LOWER_BOUNDS = {"current": 0, "1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}
DEFAULTED = "90+"
UNKNOWN = "unknown"
GONE = "gone"
BUCKETS = (*BUCKET_LOWER_BOUNDS, UNKNOWN, GONE)


def installments_missed() -> Column:
    """Return the number of installments in arrears, rounded up; null if undefined or over 32 bits.

    The 32-bit float amounts are divided in double precision, so 999.99 / 333.33 rounds up to 4.
    """
    return F.expr(
        "try_cast(ceil(try_divide(double(overdue_amt), double(due_amt))) AS int)"
    )


def first_missed_date() -> Column:
    """Return the snapshot date minus one month per missed installment; null if none were missed.

    A result before year 1 indicates a corrupt amount and also gives null.
    """
    return F.expr("""
        CASE
            WHEN installments_missed > 0
                AND installments_missed < 12 * (year(snapshot_date) - 1) + month(snapshot_date)
            THEN add_months(snapshot_date, -installments_missed)
        END
    """)


def days_past_due() -> Column:
    """Return days since the first missed date: 0 without arrears, null if that date is unknown."""
    return F.expr("if(overdue_amt > 0, datediff(snapshot_date, first_missed_date), 0)")


def is_bad(threshold: int | str = BAD_DPD, dpd_column: str = "dpd") -> Column:
    """Return whether days past due reach the threshold (a number or column name); false if null."""
    return F.expr(f"coalesce({dpd_column} >= {threshold}, false)")


def bad_flag(threshold: int | str = BAD_DPD, dpd_column: str = "dpd") -> Column:
    """Return :func:`is_bad` as 1 or 0."""
    return is_bad(threshold, dpd_column).cast("int")


def bad_rate_aggregates(threshold: int = BAD_DPD) -> list[Column]:
    """Return the ``row_count``, ``bad_rows`` and ``bad_rate`` aggregate expressions."""
    row_count = F.count("*")
    bad_count = F.count_if(is_bad(threshold))
    return [
        row_count.alias("row_count"),
        bad_count.alias("bad_rows"),
        (bad_count / row_count).alias("bad_rate"),
    ]


def bucket_number() -> Column:
    """Return the ageing bucket index, starting at 0 for current; null if ``dpd`` is null."""
    return F.expr(
        " + ".join(
            f"int(dpd >= {bound})" for bound in BUCKET_LOWER_BOUNDS.values() if bound
        )
    )


def bucket_name(index_column: str) -> Column:
    """Map a column of :func:`bucket_number` values to ageing bucket names."""
    names_sql = ", ".join(f"'{name}'" for name in BUCKET_LOWER_BOUNDS)
    return F.expr(f"coalesce(get(array({names_sql}), {index_column}), '{UNKNOWN}')")
