"""Run each streaming job until all available input is consumed, and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from duebook.plans import inputs
from duebook.plans.inputs import FIRST_DATE
from duebook.policy import BACKFILL_DATES
from duebook.sources import tables
from duebook.sources.scratch import new_scratch_path
from duebook.streaming.deliveries import DeliveryLoader
from duebook.streaming.labels import LabelAppender, LabelUpserter
from duebook.streaming.monitors import BadRateCurve, DailyChangeCounts, Watchlist


def _read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return tables.read_stream(spark, tables.table_path(data_dir, table), table)


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label loan rows as they arrive, for every month from the first backfill date onwards."""
    job = LabelAppender(spark, new_scratch_path(spark, "labels"), FIRST_DATE)
    return job.catch_up(_read_input_stream(spark, data_dir, tables.LOAN_DAILY))


def stream_csv_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files into silver as they arrive, skipping duplicate files."""
    job = DeliveryLoader(spark, new_scratch_path(spark, "deliveries"))
    return job.catch_up(_read_input_stream(spark, data_dir, tables.CSV_FILES))


def stream_bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bad-rate curve of completed loans as loan rows arrive."""
    job = BadRateCurve(spark, new_scratch_path(spark, "curve"), BACKFILL_DATES)
    return job.catch_up(_read_input_stream(spark, data_dir, tables.LOAN_DAILY))


def stream_label_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into a label store as they arrive, handling out-of-order events."""
    job = LabelUpserter(inputs.create_gold_mart(spark, data_dir))
    return job.catch_up(_read_input_stream(spark, data_dir, tables.LOAN_CHANGES))


def stream_daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct changes per booking day as they arrive."""
    job = DailyChangeCounts(spark, new_scratch_path(spark, "change-counts"))
    return job.catch_up(_read_input_stream(spark, data_dir, tables.LOAN_CHANGES))


def stream_first_bad_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of ever-bad loans, updating it for late-arriving rows."""
    job = Watchlist(spark, new_scratch_path(spark, "watchlist"), BACKFILL_DATES)
    return job.catch_up(_read_input_stream(spark, data_dir, tables.LOAN_DAILY))
