"""Input loaders and datamart builders shared by the plans."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.backfill import backfill
from duebook.jobs.layers import build_silver, ingest_bronze, load_silver
from duebook.operators import bronze, gold, silver
from duebook.policy import BACKFILL_DATES, STANDARD_LABEL, LabelDefinition
from duebook.sources import tables
from duebook.sources.datamart import Datamart
from duebook.sources.scratch import new_scratch_path
from duebook.sources.sizing import tune_session_for_table

FIRST_DATE = BACKFILL_DATES[0]
LAST_DATE = BACKFILL_DATES[-1]


def load_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extract rows for the backfill dates, in partitions small enough to sort or aggregate."""
    tuned_spark = tune_session_for_table(
        spark, tables.table_path(data_dir, tables.LOAN_DAILY)
    )
    return bronze.select_snapshots(
        tables.load_extract(tuned_spark, data_dir), BACKFILL_DATES
    )


def load_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows a backfill would write, as a projection of the extract."""
    return silver.to_silver(load_bronze_rows(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels a backfill would write, as a projection of the extract."""
    return gold.labels(load_silver_rows(spark, data_dir))


def definitions(spark: SparkSession, data_dir: str) -> Iterator[list[LabelDefinition]]:
    """Iterate over the requested label definitions in chunks."""
    return gold.iter_requested_definitions(
        tables.read(spark, data_dir, tables.LABEL_DEFINITIONS)
    )


def create_empty_mart(spark: SparkSession) -> Datamart:
    """Create an empty datamart in a new scratch directory."""
    return Datamart(spark, new_scratch_path(spark, "datamart"))


def create_bronze_mart(
    spark: SparkSession, data_dir: str, table: str = tables.LOAN_DAILY
) -> Datamart:
    """Create a datamart containing only an extract's bronze snapshots for the backfill dates."""
    mart = create_empty_mart(spark)
    ingest_bronze(tables.load_extract(spark, data_dir, table), mart, BACKFILL_DATES)
    return mart


def create_bronze_silver_mart(
    spark: SparkSession, data_dir: str, table: str = tables.LOAN_DAILY
) -> Datamart:
    """Create a datamart with :func:`create_bronze_mart` and build its silver layer."""
    mart = create_bronze_mart(spark, data_dir, table)
    build_silver(mart, BACKFILL_DATES)
    return mart


def create_silver_mart(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKFILL_DATES
) -> Datamart:
    """Create a datamart containing only the silver snapshots for the given dates."""
    mart = create_empty_mart(spark)
    load_silver(tables.load_extract(spark, data_dir), mart, dates)
    return mart


def create_gold_mart(spark: SparkSession, data_dir: str) -> Datamart:
    """Create a datamart containing only the label store of the standard backfill."""
    mart = create_empty_mart(spark)
    with mart.runs.replacing("gold", BACKFILL_DATES, STANDARD_LABEL):
        mart.gold.replace(labels(spark, data_dir), BACKFILL_DATES)
    return mart


def create_backfilled_mart(spark: SparkSession, data_dir: str) -> Datamart:
    """Create a datamart and run the standard backfill on it."""
    mart = create_empty_mart(spark)
    backfill(tables.load_extract(spark, data_dir), mart, BACKFILL_DATES)
    return mart
