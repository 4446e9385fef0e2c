"""Reconcile the contents of each stored layer against its upstream layer."""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.dates import snapshot_in
from duebook.operators import bronze, gold, profiles, silver
from duebook.policy import STANDARD_LABEL, LabelDefinition
from duebook.schema import BRONZE_COLUMNS
from duebook.sources.datamart import Datamart
from duebook.sources.local import create_local_df
from duebook.sources.scratch import write_and_read

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("stored_rows", "expected_rows", "missing_rows", "surplus_rows")
_AUDIT_COLUMNS = {
    "snapshot_date": "date",
    "layer": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "in_step": "boolean",
}


def audit(
    source_df: DataFrame,
    mart: Datamart,
    dates: Sequence[date],
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Count missing and surplus rows per date and layer, relative to the upstream layer.

    Only stored rows are compared, so a merged change appears as a mismatch in silver, and in gold
    until the date is relabelled. A missing snapshot is treated as empty. Unmatched rows are
    written to a new directory under the datamart's audit path, and no store is modified.
    """
    stores = (mart.bronze, mart.silver, mart.gold)
    bronze_df, silver_df, gold_df = (
        store.read(store.stored_of(dates)) for store in stores
    )
    bronze_df = bronze_df.select(*BRONZE_COLUMNS)
    empty_to_null = {
        name: cells.text(name)
        for name, dtype in BRONZE_COLUMNS.items()
        if dtype == "string"
    }
    layers = {
        "bronze": (
            bronze_df,
            bronze.select_snapshots(source_df, dates).withColumns(empty_to_null),
        ),
        "silver": (silver_df, silver.to_silver(bronze_df)),
        "gold": (gold_df, gold.labels(silver_df, definition)),
    }
    run_dir = f"{mart.audits}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    results = [
        result
        for layer, (stored_df, expected_df) in layers.items()
        for result in _reconcile_layer(
            layer, stored_df, expected_df, sorted(set(dates)), f"{run_dir}/{layer}"
        )
    ]
    log.info("unpaired rows are in %s", run_dir)
    return create_local_df(mart.spark, results, _AUDIT_COLUMNS)


def _reconcile_layer(
    layer: str,
    stored_df: DataFrame,
    expected_df: DataFrame,
    dates: Sequence[date],
    output_dir: str,
) -> Iterator[tuple]:
    """Yield one audit row per date. To limit the shuffle, diff only dates whose checksums differ."""
    stored_checksums, expected_checksums = (
        {
            day: summary
            for day, *summary in profiles.compute_snapshot_checksums(df).collect()
        }
        for df in (stored_df, expected_df.select(*stored_df.columns))
    )
    is_mismatched = snapshot_in(
        [
            day
            for day in dates
            if stored_checksums.get(day) != expected_checksums.get(day)
        ]
    )
    diff_df = profiles.diff_rows(
        stored_df.filter(is_mismatched),
        expected_df.filter(is_mismatched),
        stored_df.columns,
    )
    written_df = write_and_read(diff_df.withColumn("layer", F.lit(layer)), output_dir)
    totals = written_df.groupBy("snapshot_date", "side").sum("copies").collect()
    unmatched_counts = Counter({(day, side): count for day, side, count in totals})
    for day in dates:
        missing = unmatched_counts[day, "missing"]
        surplus = unmatched_counts[day, "surplus"]
        row_counts = (
            checksums[day][0] if day in checksums else 0
            for checksums in (stored_checksums, expected_checksums)
        )
        yield day, layer, *row_counts, missing, surplus, not (missing or surplus)
