"""Tune partition sizes so that the data per task stays constant as the loan book grows.

A loan row takes under 20 bytes in Parquet and ten times that in a sort or a hash table, and
grouping by loan and month barely reduces the row count. Spark sizes tasks by compressed bytes, so
by default a single task holds millions of rows.
"""

import math

from pyspark.sql import SparkSession

from duebook.sources.files import FileSystem

SCANNED_BYTES_PER_TASK = 16 << 20
SHUFFLED_BYTES_PER_TASK = 8 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def tune_session_for_table(spark: SparkSession, location: str) -> SparkSession:
    """Return a session that scans and shuffles the table at a location in small partitions.

    If the table fits in one task, return the given session. Otherwise tune a new session with
    copied settings, so the caller's other work is unaffected. Finer partition settings are kept.
    """
    num_tasks = math.ceil(
        FileSystem(spark, location).size(location) / SCANNED_BYTES_PER_TASK
    )
    if num_tasks <= 1:
        return spark
    tuned = spark.newSession()
    for key, value in spark.conf.getAll.items() - tuned.conf.getAll.items():
        tuned.conf.set(key, value)
    _cap_byte_setting(
        tuned, "spark.sql.files.maxPartitionBytes", SCANNED_BYTES_PER_TASK
    )
    _cap_byte_setting(
        tuned,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        SHUFFLED_BYTES_PER_TASK,
    )
    tuned.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(num_tasks, int(tuned.conf.get(_SHUFFLE_PARTITIONS_KEY))),
    )
    return tuned


def _cap_byte_setting(spark: SparkSession, key: str, max_bytes: int) -> None:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(
        key, min(parse_bytes(spark.conf.get(key, str(max_bytes))), max_bytes)
    )
