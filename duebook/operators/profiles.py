"""Describe the columns of stored snapshots, and compare two versions of a layer row by row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.numbers import sum_where
from duebook.operators.filters import filter_without_pushdown
from duebook.operators.membership import bloom_might_contain
from duebook.schema import LOAN_COLUMNS, quoted
from duebook.sources.local import create_local_df
from duebook.sources.scratch import temporary_table


def _unpivot_columns(values: dict[str, Column]) -> Column:
    """A generator of one ``column_name`` and ``cell`` per value."""
    named = (
        F.struct(F.lit(name.lower()).alias("column_name"), value.alias("cell"))
        for name, value in values.items()
    )
    return F.inline(F.array(*named))


def summarise_columns(rows: DataFrame) -> DataFrame:
    """Each column's type, nulls and exact number of distinct values, also if there are no rows."""

    def as_text(name: str, kind: str) -> Column:
        # Adding zero turns negative zero into zero.
        zero = f" + {kind}(0)" if kind in ("float", "double") else ""
        return F.expr(f"string({quoted(name)}{zero})")

    values = rows.select(
        _unpivot_columns({name: as_text(name, kind) for name, kind in rows.dtypes})
    )
    by_column = values.groupBy("column_name", "cell").count().groupBy("column_name")
    counts = by_column.agg(
        F.sum("count").alias("row_count"),
        sum_where(F.col("cell").isNull(), "count").alias("null_cells"),
        F.count("cell").alias("distinct_values"),
    )
    schema = [
        (place, name.lower(), kind) for place, (name, kind) in enumerate(rows.dtypes)
    ]
    described = {"place": "int", "column_name": "string", "column_type": "string"}
    columns = create_local_df(rows.sparkSession, schema, described)
    return (
        columns.join(counts, "column_name", "left")
        .fillna(0)
        .orderBy("place")
        .drop("place")
    )


def infer_column_types(bronze: DataFrame) -> DataFrame:
    """The narrowest type that fits all filled cells, per bronze snapshot and column.

    ``type_changed`` compares it with the column's last type other than ``empty``. An undeclared
    column is a ``numeric_extra`` if it holds numbers on some date and nothing else on any.
    """
    texts = {
        name: cells.text(name) for name in bronze.columns if name != "snapshot_date"
    }
    cell = F.col("cell")
    kind = (
        F.when(cell.isNull(), None)
        .when(cell.rlike(r"\A\s*[+-]?\d+\s*\z"), "integer")
        .when(cells.day("cell").isNotNull(), "date")
        .when(cells.number("cell", "double").isNotNull(), "number")
        .otherwise("text")
    )
    kinds = bronze.select("snapshot_date", _unpivot_columns(texts)).withColumn(
        "kind", kind
    )

    def all_are(*allowed: str) -> Column:
        return F.bool_and(F.col("kind").isin(*allowed))

    fitting = (
        F.when(F.count("kind") == 0, "empty")
        .when(all_are("integer"), "integer")
        .when(all_are("integer", "number"), "number")
        .when(all_are("date"), "date")
        .otherwise("text")
    )
    typed = kinds.groupBy("snapshot_date", "column_name").agg(
        F.count("kind").alias("filled_cells"), fitting.alias("found_type")
    )

    # From here on a column has one row per date.
    column = Window.partitionBy("column_name")
    found = F.nullif("found_type", F.lit("empty"))
    earlier = column.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    changed = found != F.last(found, ignorenulls=True).over(earlier)
    numeric = F.bool_and(found.isin("integer", "number")).over(column)
    extra = ~F.col("column_name").isin(*LOAN_COLUMNS)
    verdicts = {"type_changed": changed, "numeric_extra": numeric & extra}
    return typed.withColumns(verdicts).fillna(False)


def _null_safe_hash_inputs(names: Sequence[str]) -> list[Column]:
    """Hashing passes over nulls, so it is told where they are."""
    columns = [F.col(quoted(name)) for name in names]
    return [*columns, *(column.isNull() for column in columns)]


def compute_snapshot_checksums(rows: DataFrame) -> DataFrame:
    """Each date's ``row_count`` and a ``checksum`` that ignores order. No row is shuffled."""
    row_hash = F.xxhash64(*_null_safe_hash_inputs(rows.columns))
    checksum = F.sum(row_hash.cast("decimal(28, 0)")).alias("checksum")
    return rows.groupBy("snapshot_date").agg(F.count("*").alias("row_count"), checksum)


def diff_rows(
    stored: DataFrame, expected: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """What is left when equal rows pair off: each row's ``side`` and how many ``copies`` of it.

    The side is ``missing`` for expected rows and ``surplus`` for stored ones. Nulls are equal.
    """
    both = stored.selectExpr(*columns, "1 AS sign").union(
        expected.selectExpr(*columns, "-1")
    )
    excess = F.col("excess")
    alike = _find_mismatch_candidates(both, columns).groupBy(*columns)
    uneven = alike.agg(F.sum("sign").alias("excess")).filter(excess != 0)
    side = F.when(excess > 0, "surplus").otherwise("missing")
    return uneven.select(*columns, side.alias("side"), F.abs(excess).alias("copies"))


def _find_mismatch_candidates(signed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All copies of the rows whose signs don't cancel, and few others. Only hashes are shuffled.

    Signs are weighted by a second hash, so unlike rows that share the first don't cancel.
    """
    parts = _null_safe_hash_inputs(columns)
    hashed = signed.withColumn("_hash", F.xxhash64(*parts))
    weight = F.hash(*parts).cast("bigint").bitwiseOR(1)
    balances = hashed.groupBy("_hash").agg(
        F.sum(weight * F.col("sign")).alias("excess")
    )
    with temporary_table(balances.filter("excess != 0").select("_hash")) as uneven:
        return filter_without_pushdown(
            hashed, bloom_might_contain(F.col("_hash"), uneven)
        )
