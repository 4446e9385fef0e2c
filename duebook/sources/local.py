"""Move small tables, such as job arguments and fitted parameters, to and from the driver."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.schema import Columns, to_ddl
from duebook.sources.scratch import materialize

ARGUMENTS_PER_CHUNK = 1_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame via Arrow, so its size is known and reads need no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def iter_argument_chunks(arguments_df: DataFrame) -> Iterator[Sequence[Row]]:
    """Iterate over sorted, distinct job argument rows in chunks, dropping rows with nulls.

    There is always at least one chunk, which may be empty. More than one is rare.
    """
    sorted_df = arguments_df.dropna().distinct().orderBy(*arguments_df.columns)
    head = sorted_df.take(ARGUMENTS_PER_CHUNK + 1)
    if len(head) <= ARGUMENTS_PER_CHUNK:
        return iter([head])
    return batched(sorted_df.toLocalIterator(), ARGUMENTS_PER_CHUNK)


def union_chunk_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union per-chunk results, materializing all but the last to release their query plans."""
    dfs: list[DataFrame] = []
    for result_df in results:
        dfs[-1:] = [*map(materialize, dfs[-1:]), result_df]
    return reduce(DataFrame.union, dfs)
