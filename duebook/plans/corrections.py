"""Apply source corrections and restatements, and report their effect on stored rows and labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.audit import audit
from duebook.jobs.backfill import backfill
from duebook.jobs.merge import merge_into_silver
from duebook.operators import corrections, feed, gold, silver
from duebook.plans import inputs
from duebook.policy import BACKFILL_DATES
from duebook.schema import CHANGE_ID
from duebook.sources import tables

RESTATED_DATES = (
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 3, 1),
    date(2024, 12, 1),
)
AS_OF = date(2024, 7, 1)


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.LOAN_CHANGES)


def rerun_restated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite four dates in all layers of a backfilled datamart from the restated extract."""
    mart = inputs.create_backfilled_mart(spark, data_dir)
    backfill(
        tables.load_extract(spark, data_dir, tables.LOAN_RESTATED), mart, RESTATED_DATES
    )
    return mart.gold.read()


def restatement_label_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that rerunning the restated dates would add, remove or flip."""

    def build_labels(table: str) -> DataFrame:
        extract = tables.load_extract(spark, data_dir, table)
        return gold.labels(silver.build_silver_snapshots(extract, RESTATED_DATES))

    old_labels = build_labels(tables.LOAN_DAILY)
    new_labels = build_labels(tables.LOAN_RESTATED)
    return corrections.diff_labels(old_labels, new_labels)


def merge_changes_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the silver store and return it with the applied change ids."""
    mart = inputs.create_silver_mart(spark, data_dir)
    merge_into_silver(_read_changes(spark, data_dir), mart)
    return mart.silver.read(extras=CHANGE_ID)


def datamart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a backfilled datamart after merging the change feed into silver only."""
    mart = inputs.create_backfilled_mart(spark, data_dir)
    merge_into_silver(_read_changes(spark, data_dir), mart)
    return audit(tables.load_extract(spark, data_dir), mart, BACKFILL_DATES)


def label_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time labels as of the start of July 2024."""
    changes = corrections.to_silver_changes(
        _read_changes(spark, data_dir), BACKFILL_DATES
    )
    return corrections.get_labels_as_of(inputs.labels(spark, data_dir), changes, AS_OF)


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each label with its originating change and validity period."""
    changes = corrections.to_silver_changes(
        _read_changes(spark, data_dir), BACKFILL_DATES
    )
    return corrections.label_history(inputs.labels(spark, data_dir), changes)


def snapshot_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days between each snapshot and the booking of its corrections."""
    return feed.compute_change_lag_stats(_read_changes(spark, data_dir), BACKFILL_DATES)
