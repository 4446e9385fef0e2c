"""Build, extend and inspect the label store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import inspection, layers, snapshot
from duebook.jobs.backfill import backfill
from duebook.operators import borrowers, gold
from duebook.plans import inputs
from duebook.plans.inputs import LAST_DATE
from duebook.policy import BACKFILL_DATES, LabelDefinition
from duebook.sources import tables

NEXT_SNAPSHOT = date(2025, 1, 1)
EARLY_LABEL = LabelDefinition(dpd=60, mob=3)


def backfill_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze, silver and gold from the extract for all dates, and read the labels back."""
    return inputs.create_backfilled_mart(spark, data_dir).gold.read()


def monthly_label_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month after the backfill into all three layers, and read the labels back."""
    mart = inputs.create_backfilled_mart(spark, data_dir)
    backfill(tables.load_extract(spark, data_dir), mart, [NEXT_SNAPSHOT])
    return mart.gold.read()


def gold_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from the stored silver snapshot of the last backfill date."""
    mart = inputs.create_silver_mart(spark, data_dir, [LAST_DATE])
    return snapshot.gold_snapshot(mart, LAST_DATE.isoformat())


def gold_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a standard label store from stored silver, using 60 days past due at month 3."""
    mart = inputs.create_silver_mart(spark, data_dir)
    layers.build_gold(mart, BACKFILL_DATES)
    layers.relabel(mart, EARLY_LABEL)
    return mart.gold.read()


def label_store_all_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labels for every requested definition to one store, and read them back."""
    mart = inputs.create_empty_mart(spark)
    silver_df = inputs.load_silver_rows(spark, data_dir)
    for definitions in inputs.definitions(spark, data_dir):
        layers.build_definitions(silver_df, mart, BACKFILL_DATES, definitions)
    return mart.definitions.read()


def label_store_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the standard label store, along with its size."""
    return inspection.inspect_labels(inputs.create_gold_mart(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows by layer and date after a backfill."""
    return inspection.count_stored_rows(
        inputs.create_backfilled_mart(spark, data_dir), BACKFILL_DATES
    )


def one_label_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labels by loan and flag loans with conflicting labels."""
    return gold.one_label_per_loan(inputs.labels(spark, data_dir))


def borrower_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label borrowers by their loans at month six, and by any loan they hold at that time."""
    return borrowers.borrower_labels(inputs.load_silver_rows(spark, data_dir))
