"""Tables stored as one ``snapshot_date=yyyy-mm-dd`` partition per snapshot.

A single distributed write overwrites any number of snapshots. Spark stages the write and swaps
the partitions in on commit, so a job that fails before then leaves the old snapshots intact.
"""

import csv
import zlib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import snapshot_in
from duebook.policy import LabelDefinition
from duebook.schema import BRONZE_COLUMNS, LABEL_COLUMNS, Columns, to_ddl, quoted
from duebook.sources.extract import CSV_OPTIONS, conform_columns
from duebook.sources.files import FileSystem
from duebook.sources.local import create_local_df
from duebook.sources.scratch import temporary_folder
from duebook.sources.writing import (
    RowCounter,
    overwrite_partitions,
    rebalance_for_write,
)

RowCounts = dict[date, int]

_EPOCH = date(1970, 1, 1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class SnapshotStore(ABC):
    """Base class for the CSV and Parquet snapshot stores."""

    def __init__(self, spark: SparkSession, root: str, columns: Columns):
        self.spark = spark
        self.root = root
        self.columns = columns
        self._files = FileSystem(spark, root)

    def folder(self, day: date) -> str:
        """Return the partition path of a snapshot."""
        return f"{self.root}/snapshot_date={day.isoformat()}"

    def dates(self) -> list[date]:
        """Return the sorted dates of all stored snapshots, including empty ones."""
        partition_values = self._files.partition_values(self.root, "snapshot_date")
        return sorted(map(date.fromisoformat, partition_values))

    def require_dates(self) -> list[date]:
        """Return :meth:`dates`, raising if there are none so a wrong path isn't a silent no-op."""
        if dates := self.dates():
            return dates
        raise FileNotFoundError(f"no snapshots are stored in {self.root}")

    def stored_of(self, dates: Iterable[date]) -> list[date]:
        """Return the given dates that have a stored snapshot."""
        return sorted(set(dates).intersection(self.dates()))

    @abstractmethod
    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given snapshots, which must exist, or all snapshots by default."""

    def row_counts(self, dates: Iterable[date]) -> DataFrame:
        """Return the ``row_count`` of each given date that has stored rows."""
        stored_df = self.read(self.stored_of(dates))
        return stored_df.groupBy("snapshot_date").agg(F.count("*").alias("row_count"))

    def replace(
        self, rows: DataFrame, dates: Iterable[date], regroup: bool = True
    ) -> RowCounts:
        """Overwrite the given date partitions and return the row counts observed while writing.

        A date with no rows is stored as an empty snapshot. ``regroup`` rebalances the rows into
        evenly sized files, splitting large partitions across tasks; disable it for rows read
        from well-sized files that each hold a single date.
        """
        dates = sorted(set(dates))
        if not dates:
            return {}
        rows = rows.filter(snapshot_in(dates))
        if regroup:
            rows = rebalance_for_write(rows, "snapshot_date")
        counter = RowCounter(rows, F.unix_date("snapshot_date"), len(dates))
        overwrite_partitions(self._writer(counter.rows), "snapshot_date").save(
            self.root
        )
        written_counts = counter.counts()
        counts = {day: written_counts[(day - _EPOCH).days] for day in dates}
        self.store_empty([day for day in dates if not counts[day]], dict(rows.dtypes))
        return counts

    def store_empty(
        self, dates: Iterable[date], columns: Columns | None = None
    ) -> None:
        """Write empty snapshots for the dates, which a partitioned write can't do.

        One empty file is written and copied to every new partition. Only a partition with other
        files to overwrite needs its own Spark job.
        """
        if not (dates := set(dates)):
            return
        columns = columns or self.columns
        writer = self._writer(self._no_rows(columns).drop("snapshot_date")).mode(
            "overwrite"
        )
        stem = f"empty-{zlib.crc32(to_ddl(columns).encode()):08x}"
        stored_dates = self.stored_of(dates)
        for folder in map(self.folder, stored_dates):
            if not any(name.startswith(stem) for name in self._files.names(folder)):
                writer.save(folder)
        if new_dates := dates.difference(stored_dates):
            with temporary_folder(self.spark) as temp_folder:
                writer.save(temp_folder)
                scratch_fs = FileSystem(self.spark, temp_folder)
                empty_file = scratch_fs.any_data_file(temp_folder)
                content = scratch_fs.read_bytes(empty_file)
            extension = empty_file.rpartition("/")[2].partition(".")[2]
            for day in new_dates:
                self._files.publish(f"{self.folder(day)}/{stem}.{extension}", content)

    @abstractmethod
    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer configured for the store's format."""

    def _chosen(self, dates: Iterable[date] | None) -> list[date]:
        return self.dates() if dates is None else sorted(set(dates))

    def _no_rows(self, columns: Columns) -> DataFrame:
        return create_local_df(self.spark, [], columns)


class BronzeStore(SnapshotStore):
    """Raw values stored as CSV with headers. Any text round-trips unchanged."""

    # Values may contain line breaks, so files aren't splittable and their size must be capped.
    _OPTIONS = {
        **CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": True,
        "maxRecordsPerFile": 2_000_000,
    }

    COMPRESSIONS = ("none", "gzip", "lz4", "snappy")

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        super().__init__(spark, root, BRONZE_COLUMNS)
        self.compression = compression

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read each snapshot using its own header, as the schema can differ between extracts."""
        folders_by_header = defaultdict(list)
        for folder in map(self.folder, self._chosen(dates)):
            folders_by_header[
                self._files.first_line(self._files.any_data_file(folder))
            ].append(folder)
        dfs = [
            self._read_alike(header, folders)
            for header, folders in folders_by_header.items()
        ]
        return union_by_name(dfs) if dfs else self._no_rows(self.columns)

    def _read_alike(self, header: str, folders: list[str]) -> DataFrame:
        columns = {
            **dict.fromkeys(next(csv.reader([header])), "string"),
            "snapshot_date": "date",
        }
        reader = self.spark.read.schema(to_ddl(columns)).options(
            **self._OPTIONS, basePath=self.root
        )
        return conform_columns(reader.csv(folders, enforceSchema=False))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("csv").options(
            **self._OPTIONS, compression=self.compression
        )


class ParquetStore(SnapshotStore):
    """Typed rows stored as Parquet, read with an explicit schema so planning opens no footers."""

    def read(
        self, dates: Iterable[date] | None = None, extras: Columns | None = None
    ) -> DataFrame:
        """Read the declared columns and any ``extras``, which are null where a snapshot lacks them."""
        columns = {**self.columns, **(extras or {})}
        folders = (
            [self.root]
            if dates is None
            else list(map(self.folder, self._chosen(dates)))
        )
        if not folders:
            return self._no_rows(columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.root)
        return reader.parquet(*folders).selectExpr(*map(quoted, columns))

    def read_as_stored(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the snapshots with their merged schema, preserving stored column order and types."""
        dates = self._chosen(dates)
        if not dates:
            return self._no_rows(self.columns)
        # All files of a snapshot come from one write, so any one of them gives its schema.
        sample_files = [self._files.any_data_file(self.folder(day)) for day in dates]
        stored_dtypes = (
            self.spark.read.option("mergeSchema", True).parquet(*sample_files).dtypes
        )
        column_order = [name for name, _ in stored_dtypes if name != "snapshot_date"]
        column_order.insert(list(self.columns).index("snapshot_date"), "snapshot_date")
        return self.read(dates, dict(stored_dtypes)).selectExpr(
            *map(quoted, column_order)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")


class DefinitionStore:
    """Labels for multiple definitions, with one snapshot store per ``label_def`` partition."""

    _KEYS = ("label_def", "snapshot_date")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self) -> DataFrame:
        """Read the labels of all definitions."""
        return ParquetStore(self.spark, self.root, LABEL_COLUMNS).read()

    def replace(
        self,
        labels: DataFrame,
        definitions: Sequence[LabelDefinition],
        dates: Sequence[date],
    ) -> dict[str, RowCounts]:
        """Overwrite the partitions for the given definitions and dates in a single write."""
        names = [definition.name for definition in definitions]
        filtered_df = labels.filter(F.col("label_def").isin(names) & snapshot_in(dates))
        max_keys = max(len(names) * len(dates), 1)
        counter = RowCounter(
            rebalance_for_write(filtered_df, *self._KEYS),
            F.concat(*self._KEYS),
            max_keys,
        )
        overwrite_partitions(counter.rows.write, *self._KEYS).parquet(self.root)
        written_counts = counter.counts()
        counts = {
            name: {day: written_counts[f"{name}{day}"] for day in dates}
            for name in names
        }
        for name in names:
            self._clear(name, {day for day in dates if not counts[name][day]})
        return counts

    def _clear(self, label_def: str, dates: set[date]) -> None:
        if dates:
            columns = {
                name: dtype
                for name, dtype in LABEL_COLUMNS.items()
                if name != "label_def"
            }
            store = ParquetStore(
                self.spark, f"{self.root}/label_def={label_def}", columns
            )
            store.store_empty(store.stored_of(dates))
