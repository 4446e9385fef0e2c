"""Run vectorised Python on the executors and manage intermediate shuffle files."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from duebook.llm.support.arrays import get_run_bounds, mark_run_starts
from duebook.llm.support.texts import iter_block_slices
from duebook.sources.files import FileSystem
from duebook.sources.scratch import new_scratch_path

_PACKAGE = __name__.partition(".")[0]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_VAR_TYPES_CONF = "spark.sql.execution.arrow.useLargeVarTypes"

_contexts_with_package: WeakSet = WeakSet()
_ship_package_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package once per SparkContext, so that executors don't need it installed."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        archive_path = f"{new_scratch_path(spark, 'code')}.zip"
        fs = FileSystem(spark, archive_path)
        with closing(fs.hadoop.create(fs.path(archive_path))) as stream:
            stream.write(buffer.getvalue())
        fs.hadoop.deleteOnExit(fs.path(archive_path))
        spark.sparkContext.addPyFile(
            fs.hadoop.makeQualified(fs.path(archive_path)).toString()
        )
        _contexts_with_package.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int | None = None,
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to one array of the same length.

    If ``block_bytes`` is set, the first argument must hold texts, and each call to ``func``
    receives roughly that many bytes of text.
    """
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        blocks = (
            iter_block_slices(arrays[0], block_bytes) if block_bytes else [slice(None)]
        )
        results = [
            func(*(array[block] for array in arrays)).cast(arrow_type)
            for block in blocks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each Arrow batch to zero or more output batches, each given as a dict of columns."""
    return _map_partitions(
        df,
        lambda batches: (output for batch in batches for output in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
    balanced: bool = False,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` receives a batch of complete groups and their bounds.

    One call handles thousands of small groups, whereas ``applyInArrow`` makes one call per group.
    The caller must ensure that every group is small and that no key is null. If group sizes are
    skewed, ``balanced`` range-partitions the rows evenly across tasks at the cost of a sampling pass.
    """

    def apply_to_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            is_group_start = mark_run_starts(
                *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
            )
            bounds = get_run_bounds(is_group_start)[:-1]
            if bounds[-1]:
                yield from func(batch[: bounds[-1]], bounds)
            pending = [batch[bounds[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    partitioned_df = df.repartitionByRange(*keys) if balanced else df.repartition(*keys)
    return _map_partitions(
        partitioned_df.sortWithinPartitions(*keys), apply_to_complete_groups, schema
    )


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    spark = df.sparkSession
    _ship_package(spark)
    use_large_types = spark.conf.get(_LARGE_VAR_TYPES_CONF) == "true"
    arrow_schema = to_arrow_schema(
        DataType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply, schema)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each job's shuffle files as soon as the job ends, within this context.

    Otherwise they remain until the next garbage collection, and disk usage accumulates across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
