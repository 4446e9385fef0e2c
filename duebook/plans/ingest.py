"""Ingest raw extracts and delivered files into bronze and silver."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import is_month_start
from duebook.jobs import inspection, intake, snapshot
from duebook.operators import bronze, deliveries, silver, spine
from duebook.plans import inputs
from duebook.policy import BACKFILL_DATES
from duebook.schema import LOAN_COLUMNS
from duebook.sources import tables


def snapshot_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request into the month start dates it covers."""
    return spine.expand_ranges(tables.read(spark, data_dir, tables.BACKFILL_REQUESTS))


def csv_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's columns and field counts, and flag duplicate files."""
    return deliveries.check_files(tables.read(spark, data_dir, tables.CSV_FILES))


def csv_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered files into raw loan rows using each file's own header."""
    return deliveries.read_files(tables.read(spark, data_dir, tables.CSV_FILES))


def bronze_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the January 2023 snapshot into bronze and read it back."""
    source = tables.load_extract(spark, data_dir)
    return snapshot.ingest_bronze_snapshot(
        source, inputs.create_empty_mart(spark), "2023-01-01"
    )


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all backfill dates into bronze and read the store back."""
    return inputs.create_bronze_mart(spark, data_dir).bronze.read()


def bronze_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each bronze snapshot of the restated extract."""
    return inspection.infer_bronze_types(
        inputs.create_bronze_mart(spark, data_dir, tables.LOAN_RESTATED)
    )


def bronze_requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dates in the request queue and return the status of each request."""
    requests = tables.read(spark, data_dir, tables.SNAPSHOT_REQUESTS)
    source = tables.load_extract(spark, data_dir)
    return intake.process_snapshot_requests(
        requests, source, inputs.create_empty_mart(spark)
    )


def rows_outside_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that match no backfill date, recording the reason for each."""
    source = tables.load_extract(spark, data_dir)
    return intake.quarantine(source, inputs.create_empty_mart(spark), BACKFILL_DATES)


def silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw rows to the declared types, setting unparseable values to null."""
    return silver.enforce_types(tables.load_extract(spark, data_dir)).selectExpr(
        *LOAN_COLUMNS
    )


def silver_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the December 2024 silver snapshot from its stored bronze snapshot."""
    mart = inputs.create_empty_mart(spark)
    snapshot.ingest_bronze_snapshot(
        tables.load_extract(spark, data_dir), mart, "2024-12-01"
    )
    return snapshot.silver_snapshot(mart, "2024-12-01")


def snapshot_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the stored bronze and silver snapshots for December 2024."""
    mart = inputs.create_empty_mart(spark)
    snapshot_date = "2024-12-01"
    snapshot.ingest_bronze_snapshot(
        tables.load_extract(spark, data_dir), mart, snapshot_date
    )
    snapshot.silver_snapshot(mart, snapshot_date)
    bronze_profile, silver_profile = (
        inspection.describe_snapshot(mart, layer, snapshot_date)
        for layer in ("bronze", "silver")
    )
    return bronze_profile.union(silver_profile)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from stored bronze for all backfill dates and read the store back."""
    return inputs.create_bronze_silver_mart(spark, data_dir).silver.read()


def silver_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restated extract into bronze and silver, preserving its undeclared columns."""
    return inputs.create_bronze_silver_mart(
        spark, data_dir, tables.LOAN_RESTATED
    ).silver.read_as_stored()


def silver_interim_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows for mid-month snapshots, which the monthly jobs skip."""
    bronze_df = bronze.with_snapshot_date(tables.load_extract(spark, data_dir))
    return silver.to_silver(bronze_df.filter(~is_month_start("snapshot_date")))


def silver_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by loan and snapshot, keeping the most delinquent row."""
    return silver.deduplicate_loan_months(inputs.load_silver_rows(spark, data_dir))
