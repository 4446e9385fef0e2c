"""Reports on portfolio status and delinquency transitions."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import borrowers, bronze, histories, portfolio, silver
from duebook.plans import inputs
from duebook.plans.inputs import LAST_DATE
from duebook.policy import BACKFILL_DATES
from duebook.sources import tables


def arrears_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans, balances, arrears and collections by month and days-past-due bucket."""
    return portfolio.arrears_ageing(inputs.load_silver_rows(spark, data_dir))


def book_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll loans forward by month: opening plus new and reappearing, less settled and missing."""
    all_snapshots = silver.to_silver_with_nulls(
        bronze.with_snapshot_date(tables.load_extract(spark, data_dir))
    )
    return portfolio.book_roll_forward(all_snapshots, BACKFILL_DATES)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly transition rates between delinquency buckets."""
    return histories.roll_rates(inputs.load_silver_rows(spark, data_dir), LAST_DATE)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell of consecutive months in arrears, with its severity and outcome."""
    return histories.delinquency_spells(
        inputs.load_silver_rows(spark, data_dir), LAST_DATE
    )


def arrears_by_due_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days past due from the oldest unpaid installment, even in months with nothing due."""
    return histories.arrears_by_due_schedule(inputs.load_silver_rows(spark, data_dir))


def loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan with its latest status, worst status and monthly history."""
    return histories.loan_outcomes(inputs.load_silver_rows(spark, data_dir))


def top_overdue_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten borrowers with the largest arrears in each snapshot."""
    return portfolio.top_overdue_borrowers(inputs.load_silver_rows(spark, data_dir))


def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group borrower ids that are linked by loans transferred between them."""
    return borrowers.group_linked_borrowers(inputs.load_silver_rows(spark, data_dir))
