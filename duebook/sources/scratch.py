"""Scratch folders and intermediate tables on the cluster's shared storage.

Intermediate results are written rather than cached, so they survive executor loss, truncate long
lineages, and give the optimizer accurate sizes for planning and splitting joins. This module only
ever deletes the uniquely named folders that it created for these tables.
"""

import math
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import FileSystem

# Intermediate tables have no external readers, so they need no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_INPUT_BYTES_PER_FILE = 8 << 20
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="duebook-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/duebook-{purpose}-{uuid4().hex}"


def coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Repartition a result with small inputs to avoid one tiny file per shuffle partition.

    This is a no-op when AQE partition coalescing is enabled, as it usually is.
    """
    conf = rows.sparkSession.conf
    if all(conf.get(key) == "true" for key in _AQE_COALESCE_SETTINGS):
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_files = max(math.ceil(input_bytes / _INPUT_BYTES_PER_FILE), parallelism)
    is_small = 4 * num_files < int(conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_files) if is_small else rows


def write_and_read(rows: DataFrame, folder: str, **options: object) -> DataFrame:
    """Write the rows as Parquet to a folder that must not exist yet, and read them back."""
    coalesce_for_write(rows).write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows in a scratch table that is deleted when the application exits."""
    scratch_path = new_scratch_path(rows.sparkSession, "table")
    materialized_df = write_and_read(rows, scratch_path, **_NO_SUCCESS_MARKER_OPTIONS)
    fs = FileSystem(rows.sparkSession, scratch_path)
    fs.hadoop.deleteOnExit(fs.path(scratch_path))
    return materialized_df


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path that is deleted when the context exits."""
    scratch_path = new_scratch_path(spark, "table")
    try:
        yield scratch_path
    finally:
        fs = FileSystem(spark, scratch_path)
        fs.hadoop.delete(fs.path(scratch_path), True)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows in a scratch table that is deleted when the context exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield write_and_read(rows, folder, **_NO_SUCCESS_MARKER_OPTIONS)


class RollingTable(ExitStack):
    """Materialized loop state. Each version is deleted once the next is written, or on exit."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version, which may be derived from the current one."""
        with self.pop_all():
            return self.enter_context(temporary_table(rows))
