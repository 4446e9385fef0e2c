"""Row filters shared across operators."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal
from duebook.policy import COHORT_CUTOFF


def filter_has_loan_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``loan_id``."""
    return df.filter("loan_id IS NOT NULL")


def filter_has_customer_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``."""
    return df.filter("customer_id IS NOT NULL")


def filter_completed_loans(
    silver: DataFrame, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Keep rows whose ``loan_start_date`` is non-null and before the cutoff."""
    return silver.filter(F.col("loan_start_date") < date_literal(cutoff))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns derived from raw text after they are computed, rather than at the scan.

    Predicate pushdown inlines each column's full expression into the filter. For ``dpd`` that
    parses the same values a dozen times, and the generated code exceeds the JVM's compilation
    limit. Spark doesn't push down a filter on the output of a generator.
    """
    flagged = df.withColumn("_wanted", F.explode(F.array(condition)))
    return flagged.filter("_wanted").drop("_wanted")
