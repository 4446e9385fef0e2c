"""Apply and audit corrections to snapshots from the source's change feed and restated extracts.

A change is keyed by loan and snapshot date. It either deletes that key's rows or upserts a single
row in their place. The latest change by ``changed_at`` wins, with ``change_id`` breaking ties.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal
from duebook.functions.delinquency import bad_flag
from duebook.operators import gold
from duebook.operators.bronze import select_snapshots, with_snapshot_date
from duebook.operators.filters import filter_has_loan_id
from duebook.operators.groups import groups_within_size_limit
from duebook.operators.silver import to_silver_with_nulls
from duebook.operators.versions import sliced_versions, versions
from duebook.policy import NUMERIC_EXTRAS, STANDARD_LABEL, LabelDefinition
from duebook.schema import CHANGE_COLUMNS, LABEL_INPUTS, LOAN_MONTH_KEY, quoted
from duebook.sources.extract import conform_columns
from duebook.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per key, excluding the loan id string.
_KEY_OVERHEAD_BYTES = 64


class ChangeStats(NamedTuple):
    """Change counts per snapshot date, and whether the keys are small enough to broadcast."""

    changes: dict[date, int]
    is_small: bool

    @property
    def dates(self) -> list[date]:
        """The snapshot dates that have changes, in ascending order."""
        return sorted(self.changes)


def to_silver_changes(
    changes: DataFrame,
    dates: Sequence[date] | None = None,
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> DataFrame:
    """Convert changes that have a loan id and a valid snapshot date to the silver schema.

    If ``dates`` is given, only those snapshots are included. Missing numeric values stay null
    until the change is applied to silver.
    """
    if dates is None:
        parsed = with_snapshot_date(conform_columns(changes)).filter(
            "snapshot_date IS NOT NULL"
        )
    else:
        parsed = select_snapshots(changes, dates)
    return filter_has_loan_id(to_silver_with_nulls(parsed, numeric_extras))


def get_latest_changes(changes: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the latest change per loan and date, including deletes. Supports streaming."""
    value_columns = [
        quoted(name)
        for name in columns
        if name not in (*LOAN_MONTH_KEY, *CHANGE_COLUMNS)
    ]
    latest = F.max(
        F.struct("changed_at", "change_id", "is_deleted", *value_columns)
    ).alias("latest")
    return (
        changes.groupBy(*LOAN_MONTH_KEY).agg(latest).select(*LOAN_MONTH_KEY, "latest.*")
    )


def collect_change_stats(
    changes: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> ChangeStats:
    """Collect the change count and estimated key size per snapshot to the driver."""
    key_bytes = F.sum(F.octet_length("loan_id") + _KEY_OVERHEAD_BYTES)
    stats = changes.groupBy("snapshot_date").agg(F.count("*"), key_bytes).collect()
    is_small = sum(size for *_, size in stats) <= max_bytes
    return ChangeStats({day: count for day, count, _ in stats}, is_small)


def _collect_snapshot_dates(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("snapshot_date").distinct().collect()}


def find_dates_with_new_changes(
    latest_changes: DataFrame, changes: DataFrame
) -> set[date]:
    """Return the dates where a change supersedes one in ``latest_changes`` or has a new key."""
    existing, incoming = (
        df.select(
            *LOAN_MONTH_KEY,
            "changed_at",
            "change_id",
            F.lit(df is latest_changes).alias("held")
        )
        for df in (latest_changes, changes)
    )
    latest = F.max(F.struct("changed_at", "change_id", "held")).alias("latest")
    return _collect_snapshot_dates(
        existing.union(incoming)
        .groupBy(*LOAN_MONTH_KEY)
        .agg(latest)
        .filter("NOT latest.held")
    )


def find_stale_dates(
    df: DataFrame, latest_changes: DataFrame, replacements: DataFrame, broadcast: bool
) -> set[date]:
    """Return the dates where applying the latest changes would modify ``df``.

    ``df`` must have a ``change_id`` column. A date is up to date if every row of a changed key
    came from that key's latest change and no replacement row is missing.
    """
    keys = latest_changes.select(*LOAN_MONTH_KEY, F.col("change_id").alias("winner"))
    matched = df.join(F.broadcast(keys) if broadcast else keys, LOAN_MONTH_KEY)
    existing = matched.selectExpr(
        "snapshot_date", "1 AS excess", "change_id <=> winner AS is_current"
    )
    count_deltas = existing.union(
        replacements.selectExpr("snapshot_date", "-1", "true")
    )
    in_sync = F.expr("sum(excess) = 0 AND bool_and(is_current) AS in_step")
    return _collect_snapshot_dates(
        count_deltas.groupBy("snapshot_date").agg(in_sync).filter("NOT in_step")
    )


def _replace_changed_rows(
    df: DataFrame, latest_changes: DataFrame, replacements: DataFrame, broadcast: bool
) -> DataFrame:
    """Drop the rows of every key in ``latest_changes`` and append the replacements.

    Set ``broadcast`` only after checking the size of the keys. ``latest_changes`` should be
    materialized so that Spark can split skewed join partitions, which it can't do when one side
    of the join comes directly from an aggregation.
    """
    keys = latest_changes.select(*LOAN_MONTH_KEY)
    if broadcast:
        unchanged = df.join(F.broadcast(keys), LOAN_MONTH_KEY, "left_anti")
    else:
        null_key_rows = df.filter("loan_id IS NULL")
        unchanged = (
            filter_has_loan_id(df)
            .join(keys, LOAN_MONTH_KEY, "left_anti")
            .unionByName(null_key_rows)
        )
    reordered = unchanged.selectExpr(*map(quoted, df.columns))
    return reordered.unionByName(replacements, allowMissingColumns=True)


def apply_changes_to_silver(
    silver: DataFrame,
    latest_changes: DataFrame,
    broadcast: bool = False,
    fill: bool = True,
) -> DataFrame:
    """Apply the latest changes to silver, recording the ``change_id`` on each upserted row.

    With ``fill``, null numeric values in upserted rows become 0 (except ``dpd``), including in
    columns missing from the feed.
    """
    upserts = latest_changes.filter("NOT is_deleted").drop("changed_at", "is_deleted")
    if fill:
        missing_columns = {
            n: F.lit(None).cast(dtype)
            for n, dtype in silver.dtypes
            if n not in upserts.columns
        }
        fill_columns = [
            quoted(name)
            for name in (*upserts.columns, *missing_columns)
            if name != "dpd"
        ]
        upserts = upserts.withColumns(missing_columns).fillna(0, fill_columns)
    return _replace_changed_rows(silver, latest_changes, upserts, broadcast)


def apply_changes_to_labels(
    labels: DataFrame,
    latest_changes: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
    broadcast: bool = False,
) -> DataFrame:
    """Apply the latest changes to the labels, recording the ``change_id`` on each upserted row."""
    replacements = gold.labels(
        latest_changes.filter("NOT is_deleted"), definition, keep=["change_id"]
    )
    return _replace_changed_rows(labels, latest_changes, replacements, broadcast)


def get_labels_as_of(
    labels: DataFrame,
    changes: DataFrame,
    cutoff: date,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Return the point-in-time labels as known at the start of the cutoff date.

    ``changes`` is the output of :func:`to_silver_changes`.
    """
    snapshot_before_cutoff = F.col("snapshot_date") < date_literal(cutoff)
    changed_before_cutoff = F.col("changed_at") < date_literal(cutoff).cast(
        "timestamp_ntz"
    )
    latest_changes = materialize(
        get_latest_changes(
            changes.filter(snapshot_before_cutoff & changed_before_cutoff), LABEL_INPUTS
        )
    )
    is_small = collect_change_stats(latest_changes).is_small
    corrected = apply_changes_to_labels(
        labels.filter(snapshot_before_cutoff),
        latest_changes,
        definition,
        broadcast=is_small,
    )
    return corrected.drop("change_id")


def label_history(
    labels: DataFrame, changes: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Build the SCD Type 2 label history per loan and date, with null for periods with no label.

    ``labels`` holds the uncorrected labels; ``changes`` is the output of :func:`to_silver_changes`.
    """
    has_label = ~F.col("is_deleted") & (F.col("mob") == definition.mob)
    label = F.when(has_label, bad_flag(definition.dpd)).alias("label")
    corrections = changes.select(*LOAN_MONTH_KEY, "changed_at", "change_id", label)
    originals = filter_has_loan_id(labels).select(*LOAN_MONTH_KEY, "label")
    # One aggregation deduplicates redelivered changes and keeps the worst of duplicate originals.
    events = (
        corrections.unionByName(originals, allowMissingColumns=True)
        .groupBy(*LOAN_MONTH_KEY, "changed_at", "change_id")
        .agg(F.max("label").alias("label"))
    )
    build_versions = (
        versions
        if groups_within_size_limit(changes, LOAN_MONTH_KEY)
        else sliced_versions
    )
    return build_versions(
        events, LOAN_MONTH_KEY, "changed_at", "change_id", "label"
    ).selectExpr(
        *LOAN_MONTH_KEY,
        "version_no",
        "label",
        "change_id",
        "changed_at AS valid_from",
        "valid_to"
    )


def diff_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the loans and dates whose worst label differs between two sets of labels."""
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    combined = old.selectExpr(*LOAN_MONTH_KEY, "label AS old_label").unionByName(
        new.selectExpr(*LOAN_MONTH_KEY, "label AS new_label"), allowMissingColumns=True
    )
    compared = (
        filter_has_loan_id(combined)
        .groupBy(*LOAN_MONTH_KEY)
        .agg(F.max(old_label).alias("old_label"), F.max(new_label).alias("new_label"))
    )
    change_kind = (
        F.when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .when(new_label == 1, "to_bad")
        .otherwise("to_good")
    )
    return compared.filter(~old_label.eqNullSafe(new_label)).withColumn(
        "change_kind", change_kind
    )
