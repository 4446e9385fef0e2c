"""Idempotent micro-batch sink for streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.schema import Columns, to_ddl
from duebook.sources.files import FileSystem
from duebook.sources.local import create_local_df
from duebook.sources.writing import overwrite_partitions


class BatchTable:
    """A Parquet table in which each micro-batch writes its own partitions.

    A replayed batch overwrites its earlier output, and a partition is visible only once complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.columns = {**columns, "batch_id": "bigint"}
        self.partition_by = (*partition_by, "batch_id")
        self._files = FileSystem(spark, root)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows to the partitions for ``batch_id``."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id)).selectExpr(*self.columns)
        overwrite_partitions(batch_df.write, *self.partition_by).parquet(self.root)

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._files.exists(self.root)

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return self._read(self.root)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. The table must be partitioned by ``batch_id`` only."""
        return self._read(f"{self.root}/batch_id={batch_id}").drop("batch_id")

    def latest(self) -> DataFrame:
        """Read the latest batch. The table must be partitioned by ``batch_id`` only."""
        batch_ids = self._files.partition_values(self.root, "batch_id")
        return self.batch(max(map(int, batch_ids), default=0))

    def _read(self, path: str) -> DataFrame:
        if not self._files.exists(path):
            return create_local_df(self.spark, [], self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.root
        )
        return reader.parquet(path).selectExpr(*self.columns)
