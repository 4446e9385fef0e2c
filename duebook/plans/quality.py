"""Data quality checks for the extract and the labels derived from it."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import deliveries, label_audit, quality, silver
from duebook.plans import inputs
from duebook.policy import BACKFILL_DATES
from duebook.sources import tables


def raw_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, NaN and valid values in the extract by month and column."""
    return quality.profile_cells(tables.load_extract(spark, data_dir))


def repeated_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans duplicated within a snapshot and flag whether the duplicates conflict."""
    return quality.repeated_loan_months(inputs.load_silver_rows(spark, data_dir))


def loan_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months between each loan's first and last snapshots."""
    return quality.find_history_gaps(inputs.load_silver_rows(spark, data_dir))


def loan_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan ids that differ only in case, padding or leading zeros."""
    return quality.find_loan_id_variants(inputs.load_silver_rows(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months in branch files that are missing from the extract or differ in arrears."""
    raw_df = deliveries.read_files(tables.read(spark, data_dir, tables.CSV_FILES))
    delivered_df = silver.build_silver_snapshots(raw_df, BACKFILL_DATES)
    return quality.find_delivery_mismatches(
        delivered_df, inputs.load_silver_rows(spark, data_dir)
    )


def mob_calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose month on book doesn't match the time since origination."""
    return label_audit.find_mob_mismatches(inputs.load_silver_rows(spark, data_dir))


def arrears_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months whose arrears don't reconcile with the previous month."""
    return quality.find_unreconciled_arrears(inputs.load_silver_rows(spark, data_dir))


def float_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where 32-bit float precision changes the number of missed installments."""
    return label_audit.find_float_precision_errors(
        inputs.load_bronze_rows(spark, data_dir)
    )


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that depend on an unknown amount, February's shorter length or a few cents."""
    return label_audit.doubtful_labels(inputs.load_bronze_rows(spark, data_dir))


def unlabelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlabelled loans that reached the label month during the backfill, with the reason."""
    return label_audit.find_unlabelled_loans(
        inputs.load_silver_rows(spark, data_dir), BACKFILL_DATES
    )
