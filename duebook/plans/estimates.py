"""Fast approximate analyses of a large portfolio using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import sketches
from duebook.plans import inputs
from duebook.policy import BACKFILL_DATES


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per snapshot, and total and bad borrowers over twelve months."""
    return sketches.estimate_distinct_borrowers(
        inputs.load_silver_rows(spark, data_dir), BACKFILL_DATES
    )


def approx_overdue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of arrears by month on book."""
    return sketches.estimate_overdue_quantiles(inputs.load_silver_rows(spark, data_dir))


def approx_frequent_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers that account for at least 0.5% of all rows."""
    return sketches.find_frequent_borrowers(inputs.load_silver_rows(spark, data_dir))


def cohort_loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full histories for a deterministic 10% sample of completed loans."""
    return sketches.sample_cohort(inputs.load_silver_rows(spark, data_dir))
