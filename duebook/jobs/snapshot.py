"""Jobs that build one layer for a single snapshot date, for use from a scheduler or notebook.

Dates are strings in yyyy-m-d format; anything else is rejected before any I/O. Each job overwrites
only that date's partition, even if the result is empty, and returns the stored snapshot.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from duebook.days import parse_day
from duebook.jobs import layers
from duebook.policy import NUMERIC_EXTRAS, LabelDefinition
from duebook.sources.datamart import Datamart


def ingest_bronze_snapshot(
    source_df: DataFrame, mart: Datamart, snapshot_date: str
) -> DataFrame:
    """Ingest the date's source rows into bronze with their values unchanged."""
    day = parse_day(snapshot_date)
    layers.ingest_bronze(source_df, mart, [day])
    return mart.bronze.read([day])


def silver_snapshot(
    mart: Datamart, snapshot_date: str, numeric_extras: Collection[str] = NUMERIC_EXTRAS
) -> DataFrame:
    """Build the date's silver snapshot from its stored bronze snapshot."""
    day = parse_day(snapshot_date)
    layers.build_silver(mart, [day], numeric_extras)
    return mart.silver.read_as_stored([day])


def gold_snapshot(
    mart: Datamart, snapshot_date: str, definition: LabelDefinition | None = None
) -> DataFrame:
    """Build labels from the date's stored silver snapshot and log the input row count."""
    day = parse_day(snapshot_date)
    layers.log_row_counts("read from silver", {day: mart.silver.read([day]).count()})
    layers.build_gold(mart, [day], definition)
    return mart.gold.read([day])
