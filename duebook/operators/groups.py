"""Skew-safe group operations, for keys where one group may hold most of the table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

# Groups up to this size are small enough to sort in a single task.
MAX_ROWS_PER_GROUP = 10_000

# An aggregate function that can merge its own partial results (min, max, sum), and its input column.
Measure = tuple[Callable[[str], Column], str]


def groups_within_size_limit(df: DataFrame, keys: Sequence[str]) -> bool:
    """Count every group and return whether all are small enough for an unsalted window."""
    return (
        df.groupBy(*keys).count().filter(F.col("count") > MAX_ROWS_PER_GROUP).isEmpty()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Groups are salted by the hash of ``salt_by``. Partial aggregates are computed per salt bucket,
    merged into group totals, and joined back on the salted key. The input is scanned twice, and
    the keys must not be null.
    """
    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    partials_df = salted_df.groupBy(*salted_keys).agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in measures.items()
        }
    )
    return salted_df.join(totals_df, salted_keys).select(*df.columns, *measures)
