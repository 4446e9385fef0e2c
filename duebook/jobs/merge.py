"""Merge the source's change feed into stored snapshots, rewriting only the affected partitions.

If the changed keys are small enough to broadcast, stored rows are rewritten without a shuffle.
Otherwise a Bloom filter selects the rows that may match a change. Only those rows are joined and
rebalanced; the rest are written without a shuffle.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import snapshot_in
from duebook.jobs.layers import build_gold, resolve_definition, log_row_counts
from duebook.operators import corrections, gold
from duebook.operators.corrections import MAX_BROADCAST_BYTES
from duebook.operators.membership import bloom_might_contain
from duebook.policy import NUMERIC_EXTRAS, LabelDefinition
from duebook.schema import CHANGE_ID, LABEL_INPUTS, LOAN_MONTH_KEY
from duebook.sources.datamart import Datamart
from duebook.sources.scratch import RollingTable
from duebook.sources.stores import RowCounts, union_by_name
from duebook.sources.writing import rebalance_for_write

log = logging.getLogger(__name__)


def merge_into_silver(
    changes_df: DataFrame,
    mart: Datamart,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> RowCounts:
    """Apply raw changes to stored silver and return the row counts of the rewritten snapshots.

    The latest change per loan and date, including deletes, is stored alongside silver and compared
    with later deliveries. This makes the merge order-independent and idempotent: replaying a feed
    rewrites nothing, and rerunning completes an interrupted merge. Changes to a monthly snapshot
    that isn't built yet are deferred. Changes to any other missing date are counted and skipped.
    """
    stored_dates = set(mart.silver.require_dates())
    incoming_df = corrections.to_silver_changes(
        changes_df, numeric_extras=numeric_extras
    )
    stats = corrections.collect_change_stats(incoming_df, most_broadcast_bytes)
    dates = {day for day in stats.dates if day in stored_dates or day.day == 1}
    log.info(
        "%d changes wait for their month, and %d to other days that aren't stored are left out",
        sum(stats.changes[day] for day in dates - stored_dates),
        sum(count for day, count in stats.changes.items() if day not in dates),
    )

    corrected_dates = mart.corrections.stored_of(dates)
    updated_dates = _upsert_latest_changes(
        incoming_df.filter(snapshot_in(dates)), mart, dates, corrected_dates
    )
    can_broadcast = stats.is_small
    stale_dates = updated_dates & stored_dates
    if corrected_dates:
        all_latest_df = mart.corrections.read(dates & stored_dates)
        can_broadcast = corrections.collect_change_stats(
            all_latest_df, most_broadcast_bytes
        ).is_small
    if unchanged_dates := (dates & stored_dates) - updated_dates:
        # These dates have no new changes, but an interrupted merge may have left silver stale.
        silver_df = mart.silver.read(unchanged_dates, CHANGE_ID)
        latest_df = mart.corrections.read(unchanged_dates)
        stale_dates |= corrections.find_stale_dates(
            silver_df, latest_df, latest_df.filter("NOT is_deleted"), can_broadcast
        )
    if not stale_dates:
        return {}

    silver_df = mart.silver.read_as_stored(stale_dates)
    latest_df = mart.corrections.read_as_stored(stale_dates)
    merged_df = _apply_changes(silver_df, latest_df, can_broadcast)
    with mart.runs.replacing("silver", stale_dates):
        return log_row_counts(
            "silver", mart.silver.replace(merged_df, stale_dates, regroup=False)
        )


def _apply_changes(
    silver_df: DataFrame, changes_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Apply the latest changes to stored rows and return the result partitioned for writing."""
    if can_broadcast:
        return corrections.apply_changes_to_silver(
            silver_df, changes_df, broadcast=True
        )
    key_hash = F.xxhash64(*LOAN_MONTH_KEY)
    might_match = bloom_might_contain(
        key_hash, changes_df.select(key_hash.alias("key"))
    )
    joined_df = corrections.apply_changes_to_silver(
        silver_df.filter(might_match), changes_df
    )
    return union_by_name(
        [
            silver_df.filter(~might_match),
            rebalance_for_write(joined_df, "snapshot_date"),
        ]
    )


def _upsert_latest_changes(
    incoming_df: DataFrame,
    mart: Datamart,
    dates: set[date],
    corrected_dates: Sequence[date],
) -> set[date]:
    """Upsert the latest change per key into the corrections store and return the updated dates."""
    existing_df = mart.corrections.read_as_stored(corrected_dates)
    updated_dates = dates.difference(corrected_dates)
    if corrected_dates:
        updated_dates |= corrections.find_dates_with_new_changes(
            existing_df, incoming_df.filter(snapshot_in(corrected_dates))
        )
    combined_df = union_by_name([existing_df, incoming_df])
    mart.corrections.replace(
        corrections.get_latest_changes(combined_df, combined_df.columns), updated_dates
    )
    return updated_dates


def relabel_merged(
    mart: Datamart, definition: LabelDefinition | None = None
) -> RowCounts:
    """Relabel the corrected silver snapshots that have changed since they were last labelled."""
    definition = resolve_definition(mart, definition)
    finished_dates = {
        day
        for day, status in mart.runs.status().items()
        if status.is_finished(definition)
    }
    corrected_dates = mart.silver.stored_of(mart.corrections.dates())
    return build_gold(
        mart, [day for day in corrected_dates if day not in finished_dates], definition
    )


def upsert_labels(
    changes_df: DataFrame,
    mart: Datamart,
    definition: LabelDefinition | None = None,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> RowCounts:
    """Apply the latest changes, one per loan and date, to existing label store snapshots.

    A snapshot is rewritten only if a label is inserted, updated or deleted. A newer change already
    merged into silver takes precedence over an incoming one.
    """
    definition = resolve_definition(mart, definition)
    stats = corrections.collect_change_stats(changes_df, most_broadcast_bytes)
    dates = mart.gold.stored_of(stats.dates)
    changes_df = changes_df.filter(snapshot_in(dates))
    with RollingTable() as table:
        if corrected_dates := mart.corrections.stored_of(dates):
            corrections_df = mart.corrections.read(corrected_dates).join(
                changes_df, LOAN_MONTH_KEY, "left_semi"
            )
            combined_df = union_by_name([changes_df, corrections_df])
            changes_df = table.replace(
                corrections.get_latest_changes(combined_df, LABEL_INPUTS)
            )
        new_labels_df = gold.labels(changes_df.filter("NOT is_deleted"), definition)
        stored_df = mart.gold.read(dates, CHANGE_ID)
        stale_dates = corrections.find_stale_dates(
            stored_df, changes_df, new_labels_df, stats.is_small
        )
        stored_df = mart.gold.read(stale_dates, CHANGE_ID)
        merged_df = corrections.apply_changes_to_labels(
            stored_df, changes_df, definition, stats.is_small
        )
        return log_row_counts(
            "gold",
            mart.gold.replace(merged_df, stale_dates, regroup=not stats.is_small),
        )
