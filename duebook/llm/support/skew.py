"""Joins and row numbering for skewed data, where one key may hold a third of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 64


class SaltedGroups:
    """Aggregates groups and joins the results back, salting keys to spread them across tasks.

    Each row gets one of 64 salts, and a group's summary records the salts in use in a bitmask.
    The summary is replicated for those salts only, so the many small groups add no overhead.
    Adaptive query execution further splits a hot key's partitions. The input is read twice.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]):
        self._keys = list(keys)
        salt = F.pmod(F.xxhash64(*spread_by, F.lit("salt")), F.lit(_NUM_SALTS)).cast(
            "int"
        )
        self._rows = rows.withColumn("salt", salt)

    def agg(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per group, adding the ``salts`` bitmask that :meth:`join` needs."""
        salt_mask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
        return self._rows.groupBy(*self._keys).agg(*agg_exprs, salt_mask)

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join the input rows to a summary derived from :meth:`agg`."""
        all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
        used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
        salted_summary = summary.withColumn("salt", F.explode_outer(used_salts)).drop(
            "salts"
        )
        return self._rows.join(salted_summary, [*self._keys, "salt"], how).drop("salt")


def add_salted_row_number(
    rows: DataFrame, key: str, order_by: Sequence[str], lanes: int
) -> DataFrame:
    """Add ``number``, a deterministic, consecutive, zero-based row number within each group.

    Each group is hashed on ``order_by`` into ``lanes`` salt buckets, which are sorted independently.
    """
    salted_rows = rows.withColumn("lane", F.pmod(F.xxhash64(*order_by), F.lit(lanes)))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        salted_rows.groupBy(key, "lane")
        .count()
        .select(key, "lane", offset.alias("before"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "lane").orderBy(*order_by)) - 1
    )
    joined = salted_rows.join(bucket_offsets, [key, "lane"])
    return joined.withColumn("number", F.col("before") + index_in_bucket).drop(
        "lane", "before"
    )


def replicate_to_tiles(rows: DataFrame, num_partner_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with blocks below ``num_partner_blocks``.

    A tile is keyed by its two blocks, ``low`` and ``high``, and is small enough to compare in one
    matrix product. This spreads a large group across tasks without materializing its pairs as rows.
    """
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), num_partner_blocks - 1))
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return rows.withColumn("partner", partner).withColumns(tile_keys).drop("partner")
