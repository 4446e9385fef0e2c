"""Build each layer's snapshots from the upstream layer. Each job processes all dates in one pass.

Merged and streamed changes survive a rebuild: every build reapplies them, including changes that
arrived before the snapshot was first built.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import snapshot_in
from duebook.operators import bronze, corrections, gold, silver
from duebook.policy import NUMERIC_EXTRAS, STANDARD_LABEL, LabelDefinition
from duebook.schema import LABEL_INPUTS, SILVER_COLUMNS
from duebook.sources.datamart import Datamart
from duebook.sources.scratch import materialize
from duebook.sources.stores import RowCounts, union_by_name

log = logging.getLogger(__name__)


class MixedDefinitionsError(ValueError):
    """Raised when a job would leave more than one label definition in the label store."""


def log_row_counts(prefix: str, counts: RowCounts) -> RowCounts:
    """Log the row count for each date and return the counts unchanged."""
    for day, row_count in counts.items():
        log.info("%s %s: %d rows", prefix, day, row_count)
    return counts


def ingest_bronze(
    source_df: DataFrame,
    mart: Datamart,
    dates: Sequence[date],
    sorted_by_date: bool = False,
) -> RowCounts:
    """Overwrite the given bronze date partitions with the matching source rows.

    Set ``sorted_by_date`` to skip the shuffle, which a sorted source doesn't need to produce
    well-sized files. If the source isn't actually sorted, the same rows go to more, smaller files.
    """
    bronze_df = bronze.select_snapshots(source_df, dates)
    with mart.runs.replacing("bronze", dates):
        return log_row_counts(
            "bronze", mart.bronze.replace(bronze_df, dates, regroup=not sorted_by_date)
        )


def build_silver(
    mart: Datamart,
    dates: Sequence[date],
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> RowCounts:
    """Overwrite the given silver date partitions from the stored bronze snapshots."""
    silver_df = silver.to_silver(mart.bronze.read(dates), numeric_extras)
    return _write_silver(silver_df, mart, dates, regroup=False)


def load_silver(
    source_df: DataFrame,
    mart: Datamart,
    dates: Sequence[date],
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> RowCounts:
    """Overwrite the given silver date partitions directly from the source, bypassing bronze."""
    silver_df = silver.build_silver_snapshots(source_df, dates, numeric_extras)
    return _write_silver(silver_df, mart, dates, regroup=True)


def _write_silver(
    df: DataFrame, mart: Datamart, dates: Sequence[date], regroup: bool
) -> RowCounts:
    if string_cols := [
        c for c, dtype in df.dtypes if dtype == "string" and c not in SILVER_COLUMNS
    ]:
        log.info("extra columns left as text: %s", ", ".join(string_cols))
    if corrected_dates := mart.corrections.stored_of(dates):
        changes_df = mart.corrections.read_as_stored(corrected_dates)
        can_broadcast = corrections.collect_change_stats(changes_df).is_small
        df = corrections.apply_changes_to_silver(
            df, changes_df, broadcast=can_broadcast
        )
        regroup = regroup or not can_broadcast
    with mart.runs.replacing("silver", dates):
        return log_row_counts("silver", mart.silver.replace(df, dates, regroup=regroup))


def resolve_definition(
    mart: Datamart,
    requested: LabelDefinition | None = None,
    overwrite_dates: Collection[date] = (),
) -> LabelDefinition:
    """Return the requested definition, falling back to the stored one, then the standard one.

    Raises :class:`MixedDefinitionsError` if a snapshot outside ``overwrite_dates`` uses another.
    """
    stored_dates = set(mart.gold.dates())
    retained_names = _get_stored_definitions(
        mart, stored_dates.difference(overwrite_dates)
    )
    if requested is None:
        names = (
            retained_names
            or _get_stored_definitions(mart, stored_dates)
            or {STANDARD_LABEL.name}
        )
    else:
        names = retained_names | {requested.name}
    if len(names) > 1:
        conflicting = " and ".join(sorted(names))
        raise MixedDefinitionsError(
            f"the label store would mix {conflicting}; relabel all of it, naming both dpd and mob"
        )
    return requested or LabelDefinition.parse(*names)


def _get_stored_definitions(mart: Datamart, dates: Collection[date]) -> set[str]:
    """Return the dates' definition names from the run log, falling back to the stored labels."""
    logged_defs = {
        day: status.label_defs
        for day, status in mart.runs.status().items()
        if day in dates
    }
    names = {name for label_defs in logged_defs.values() for name in label_defs}
    if unlogged_dates := [day for day in dates if not logged_defs.get(day)]:
        label_defs_df = mart.gold.read(unlogged_dates).select("label_def").distinct()
        names.update(name for (name,) in label_defs_df.collect())
    return names


def build_gold(
    mart: Datamart,
    dates: Sequence[date],
    definition: LabelDefinition | None = None,
    to_follow: Collection[date] = (),
) -> RowCounts:
    """Overwrite the given label store date partitions from the stored silver snapshots.

    The definition is determined by :func:`resolve_definition`. When migrating the store to a new
    definition in batches, pass the dates of the remaining batches as ``to_follow``.
    """
    definition = resolve_definition(mart, definition, {*dates, *to_follow})
    labels_df = gold.labels(mart.silver.read(dates), definition)
    if mart.streamed_changes.exists():
        streamed_df = mart.streamed_changes.read().filter(snapshot_in(dates))
        merged_df = mart.corrections.read(mart.corrections.stored_of(dates))
        changes_df = materialize(
            corrections.get_latest_changes(
                union_by_name([streamed_df, merged_df]), LABEL_INPUTS
            )
        )
        can_broadcast = corrections.collect_change_stats(changes_df).is_small
        labels_df = corrections.apply_changes_to_labels(
            labels_df, changes_df, definition, broadcast=can_broadcast
        )
    with mart.runs.replacing("gold", dates, definition):
        return log_row_counts("gold", mart.gold.replace(labels_df, dates))


def relabel(mart: Datamart, definition: LabelDefinition) -> RowCounts:
    """Rebuild every label store snapshot from stored silver using the given definition."""
    return build_gold(mart, mart.gold.require_dates(), definition)


def build_definitions(
    silver_df: DataFrame,
    mart: Datamart,
    dates: Sequence[date],
    definitions: Sequence[LabelDefinition],
) -> dict[str, RowCounts]:
    """Overwrite the given definitions in the multi-definition store, leaving others unchanged."""
    labels_df = gold.build_labels_for_definitions(silver_df, definitions)
    counts_by_definition = mart.definitions.replace(labels_df, definitions, dates)
    return {
        name: log_row_counts(name, counts)
        for name, counts in counts_by_definition.items()
    }
