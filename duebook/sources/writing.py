"""Shared helpers for partitioned writes."""

from collections import Counter

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F


def rebalance_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows so that each task writes few partitions and produces well-sized files.

    Unlike ``repartition``, this never sends a skewed partition to a single task: AQE splits it,
    and with AQE disabled no shuffle takes place.
    """
    return rows.hint("rebalance", *partition_columns)


def overwrite_partitions(
    writer: DataFrameWriter, *partition_columns: str
) -> DataFrameWriter:
    """Configure dynamic partition overwrite, which replaces only partitions that receive rows."""
    dynamic_writer = writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    return dynamic_writer.partitionBy(*partition_columns)


class RowCounter:
    """Count ``rows`` per key during a write, avoiding a second scan."""

    def __init__(self, rows: DataFrame, key: Column, most_keys: int):
        # Observed metrics can't be grouped, but a top-k sketch with room for every key is exact.
        top_k = F.call_function(
            "approx_top_k", key, F.lit(most_keys), F.lit(2 * most_keys + 8)
        )
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.map_from_entries(top_k).alias("counts")
        )

    def counts(self) -> Counter:
        """Return the row count per key. Call only after ``rows`` have been written."""
        return Counter(self._observation.get["counts"])
