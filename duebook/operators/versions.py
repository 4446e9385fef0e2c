"""Convert an event log into numbered versions with validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize


def versions(
    events: DataFrame, keys: Sequence[str], time: str, tiebreaker: str, value: str
) -> DataFrame:
    """Return the events that change their key's value, adding ``version_no`` and ``valid_to``.

    Each key's initial value is null, and events with a null time sort first. Keys must be non-null,
    and (time, tiebreaker) must be unique within a key. Each key's events are sorted in one task.
    """
    key_window = Window.partitionBy(*keys).orderBy(time, tiebreaker)
    return (
        events.withColumn(
            "_opens", ~F.col(value).eqNullSafe(F.lag(value).over(key_window))
        )
        .filter("_opens")
        .drop("_opens")
        .withColumns(
            {
                "version_no": F.row_number().over(key_window),
                "valid_to": F.lead(time).over(key_window),
            }
        )
    )


def sliced_versions(
    events: DataFrame, keys: Sequence[str], time: str, tiebreaker: str, value: str
) -> DataFrame:
    """Compute :func:`versions` for skewed keys with too many events to sort in one task.

    The log is range-partitioned into evenly sized slices, and versions are computed per slice.
    A summary with one row per key and slice propagates values and numbering across boundaries.
    """
    partitioned = events.repartitionByRange(*keys, time, tiebreaker)
    # Range boundaries are sampled, so materialize the slice ids to keep them stable downstream.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(time, tiebreaker)
    value_changed = ~F.col(value).eqNullSafe(F.lag(value).over(slice_window))
    candidates = (
        sliced.withColumn(
            "_opens", value_changed | (F.row_number().over(slice_window) == 1)
        )
        .filter("_opens")
        .withColumns(
            {
                "_no": F.row_number().over(slice_window),
                "_until": F.lead(time).over(slice_window),
            }
        )
    )
    return (
        candidates.join(
            _compute_slice_boundaries(candidates, keys, time, value), slice_keys
        )
        .filter("NOT (_continues AND _no = 1)")
        .select(
            *events.columns,
            (F.col("_offset") + F.col("_no")).cast("int").alias("version_no"),
            F.coalesce("_until", "_next_opening").alias("valid_to"),
        )
    )


def _compute_slice_boundaries(
    candidates: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compute the metadata needed to merge each key's versions across slices.

    ``_continues`` is true if the slice's first candidate repeats the preceding value, ``_offset``
    shifts its version numbers, and ``_next_opening`` is the start of the first version after it.
    """
    slice_stats = candidates.groupBy(*keys, "_slice").agg(
        F.count("*").alias("found"),
        F.min_by(value, "_no").alias("first_value"),
        F.max_by(value, "_no").alias("last_value"),
        F.min_by(time, "_no").alias("first_time"),
        F.min_by("_until", "_no").alias("second_time"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    later_slices_window = key_window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    version_count = F.col("found") - F.col("_continues").cast("int")
    first_version_start = F.when(F.col("_continues"), F.col("second_time")).otherwise(
        F.col("first_time")
    )
    return slice_stats.withColumn("_continues", is_continuation).select(
        *keys,
        "_slice",
        "_continues",
        (F.sum(version_count).over(key_window) - F.col("found")).alias("_offset"),
        F.min(first_version_start).over(later_slices_window).alias("_next_opening"),
    )
