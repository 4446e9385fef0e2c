"""A local Spark session tuned for small test inputs."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Code generation for hundreds of queries overflows the JVM's default code cache.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
if sys.platform == "linux":
    # Hadoop spawns a process for each local file it creates.
    _JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


def local_session(base_dir: Path) -> SparkSession:
    """Create a local session that stores its files under base_dir and retries failed tasks once."""
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.leafNodeDefaultParallelism": 2,
        "spark.sql.shuffle.partitions": 4,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    spark = SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session on the same SparkContext with the given SQL settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def started[K, V](
    cases: Iterable[K], run: Callable[[K], V]
) -> Iterator[dict[K, Future[V]]]:
    """Run cases concurrently and yield their futures, since a small job leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)
