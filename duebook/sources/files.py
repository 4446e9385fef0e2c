"""Directory listing and small-file I/O on any file system that Spark is configured for."""

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of a location, which PySpark has no API for."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    @cached_property
    def hadoop(self) -> JavaObject:
        """The ``org.apache.hadoop.fs.FileSystem``, configured with the session's settings."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self.path(self._location).getFileSystem(hadoop_conf)

    def path(self, location: str) -> JavaObject:
        """Convert a location to a Hadoop ``Path`` for use with :attr:`hadoop`."""
        return self._new("org.apache.hadoop.fs.Path", location)

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at the location."""
        return self.hadoop.exists(self.path(location))

    def is_file(self, location: str) -> bool:
        """Return whether the location is a file."""
        return self.hadoop.isFile(self.path(location))

    def size(self, pattern: str) -> int:
        """Return the total bytes of all files and folders matching a glob, or 0 if none match."""
        matches = self.hadoop.globStatus(self.path(pattern)) or ()
        return sum(
            self.hadoop.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names(self, folder: str) -> Iterator[str]:
        """Lazily yield the entry names in a folder, or nothing if it doesn't exist."""
        path = self.path(folder)
        if self.hadoop.exists(path):
            entries = self.hadoop.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def partition_values(self, folder: str, column: str) -> list[str]:
        """Return the partition values of a folder's ``column=value`` subfolders."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(folder)
            if name.startswith(prefix)
        ]

    def partitions(self, pattern: str) -> Iterator[tuple[dict[str, str], int]]:
        """Yield the ``column=value`` partition spec and size of each path matching a glob."""
        for status in self.hadoop.globStatus(self.path(pattern)) or ():
            parts = status.getPath().toString().split("/")
            yield dict(
                part.split("=", 1) for part in parts if "=" in part
            ), status.getLen()

    def any_data_file(self, folder: str) -> str:
        """Return the path of one data file in a folder, skipping the files Spark ignores."""
        for name in self.names(folder):
            if not name.startswith(("_", ".")):
                return f"{folder}/{name}"
        raise FileNotFoundError(f"nothing is stored in {folder}")

    def first_line(self, file: str) -> str:
        """Read the first line of a UTF-8 text file, which may be compressed."""
        path = self.path(file)
        factory_class = "org.apache.hadoop.io.compress.CompressionCodecFactory"
        codec = self._new(factory_class, self.hadoop.getConf()).getCodec(path)
        raw_stream = self.hadoop.open(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            reader = self._new("java.io.InputStreamReader", stream, "UTF-8")
            return self._new("java.io.BufferedReader", reader).readLine() or ""

    def read_bytes(self, file: str) -> bytes:
        """Read the entire content of a small file."""
        with closing(self.hadoop.open(self.path(file))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, file: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        folder, sep, name = file.rpartition("/")
        temp_file = f"{folder}{sep}_{name}.draft"
        with closing(self.hadoop.create(self.path(temp_file))) as stream:
            stream.write(content)
        self.rename(temp_file, file)

    def rename(self, source: str, target: str) -> None:
        """Rename a file. The target path must not exist."""
        if self.exists(target) or not self.hadoop.rename(
            self.path(source), self.path(target)
        ):
            raise OSError(f"can't make {target}; is another job writing there?")

    def _new(self, java_class: str, *args: object) -> JavaObject:
        return getattr(self._spark._jvm, java_class)(*args)
