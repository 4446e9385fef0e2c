"""Inspect and profile the data stored in a datamart."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.days import parse_day
from duebook.operators import profiles
from duebook.operators.gold import preview_labels
from duebook.operators.spine import sum_counts_on_date_spine
from duebook.schema import LOAN_COLUMNS
from duebook.sources.datamart import Datamart
from duebook.sources.scratch import materialize
from duebook.sources.stores import union_by_name

log = logging.getLogger(__name__)


def count_stored_rows(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Count the rows in each layer's files per date, returning 0 where there is no data."""
    stores = {
        "bronze_rows": mart.bronze,
        "silver_rows": mart.silver,
        "gold_rows": mart.gold,
    }
    count_dfs = (
        store.row_counts(dates).toDF("snapshot_date", name)
        for name, store in stores.items()
    )
    return sum_counts_on_date_spine(union_by_name(count_dfs), dates)


def inspect_labels(mart: Datamart, num_rows: int = 20) -> DataFrame:
    """Log the schema of the label store's files and return a preview of its first rows."""
    labels_df = mart.gold.read_as_stored(mart.gold.require_dates())
    log.info("label store columns: %s", ", ".join(map(" ".join, labels_df.dtypes)))
    return preview_labels(labels_df, num_rows)


def read_stored_snapshot(mart: Datamart, layer: str, snapshot_date: str) -> DataFrame:
    """Read a layer's snapshot for ``snapshot_date`` (yyyy-m-d), with all its stored columns."""
    readers = {
        "bronze": mart.bronze.read,
        "silver": mart.silver.read_as_stored,
        "gold": mart.gold.read_as_stored,
    }
    if layer not in readers:
        raise ValueError(f"{layer!r} is none of {', '.join(readers)}")
    return readers[layer]([parse_day(snapshot_date)])


def describe_snapshot(mart: Datamart, layer: str, snapshot_date: str) -> DataFrame:
    """Profile each column from :func:`read_stored_snapshot`: type, null count and distinct count."""
    summary_df = profiles.summarise_columns(
        read_stored_snapshot(mart, layer, snapshot_date)
    )
    return summary_df.select(F.lit(layer).alias("layer"), "*")


def infer_bronze_types(
    mart: Datamart, dates: Sequence[date] | None = None
) -> DataFrame:
    """Infer column types from bronze snapshots and log which extra columns are numeric."""
    types_df = materialize(profiles.infer_column_types(mart.bronze.read(dates)))
    numeric_flags = sorted(
        types_df.select("column_name", "numeric_extra").distinct().collect()
    )
    for flag, title in {
        True: "numeric extra columns",
        False: "extra columns of text",
    }.items():
        names = [
            name
            for name, is_numeric in numeric_flags
            if is_numeric == flag and name not in LOAN_COLUMNS
        ]
        log.info("%s: %s", title, ", ".join(names) or "none")
    return types_df
