"""Validate and parse CSV extracts that are delivered as one row per file.

Column order and case vary by branch, so each file is parsed using its own header. An invalid file
gets a ``verdict`` and yields no rows; it never fails the other files. Each file is a single column
value, limited to 2 GB, and is parsed in linear time by the task that reads it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells, csv_text
from duebook.operators.groups import with_group_aggregates
from duebook.schema import LOAN_COLUMNS
from duebook.sources.scratch import materialize

OK = "ok"


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add a null-safe SHA-256 ``fingerprint`` of each file's name and contents."""
    hashes = (
        F.coalesce(F.sha2(name, 256), F.lit("none"))
        for name in ("file_name", "csv_text")
    )
    return files.withColumn(
        "fingerprint", F.unhex(F.sha2(F.concat_ws("/", *hashes), 256))
    )


def _with_header_validation(files: DataFrame) -> DataFrame:
    """Add ``lines``, ``filled`` (non-empty lines), ``header``, ``missing`` and ``verdict``."""
    verdict = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise(OK)
    )
    return (
        files.withColumn("lines", csv_text.split_lines(F.col("csv_text")))
        .withColumn("filled", F.array_remove("lines", ""))
        .withColumn("header_line", cells.ascii_lower(F.get("filled", 0)))
        .withColumn("header", csv_text.split_fields(F.col("header_line")))
        .withColumn("missing", F.array_except(F.lit(list(LOAN_COLUMNS)), "header"))
        .withColumn("verdict", verdict)
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``verdict``, missing columns, extra column count and line counts."""
    is_ok = F.col("verdict") == OK
    num_columns = F.size("header")
    ragged_lines = F.filter(
        "filled", lambda line: F.size(csv_text.split_fields(line)) != num_columns
    )
    missing_columns = F.when(
        F.col("verdict") == "missing_columns", F.array_join("missing", ",")
    )
    return _with_header_validation(files).select(
        *files.columns,
        "verdict",
        missing_columns.alias("missing_columns"),
        F.greatest(F.array_size("filled") - 1, F.lit(0)).alias("data_lines"),
        F.when(is_ok, num_columns - len(LOAN_COLUMNS)).alias("extra_columns"),
        F.when(is_ok, F.size(ragged_lines)).alias("ragged_lines"),
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return one validation report row per file, with the lowest id among identical files.

    File contents are read once and never shuffled: duplicates are matched by fingerprint.
    """
    reports = materialize(
        inspect_files(with_fingerprint(files)).drop("file_name", "csv_text")
    )
    aggregates = {"first_file_id": (F.min, "file_id")}
    return with_group_aggregates(reports, ["fingerprint"], "file_id", aggregates).drop(
        "fingerprint"
    )


def read_files(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Parse valid files into one row per data line: ``keep``, ``line_no``, raw loan columns."""
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in LOAN_COLUMNS
    )
    validated = _with_header_validation(files).select(
        *keep,
        F.expr(f"array({positions}) AS positions"),
        F.expr("array_position(lines, get(filled, 0)) AS header_no"),
        F.when(F.col("verdict") == OK, F.col("lines")).alias("lines"),
    )
    # An outer explode stops Spark from inferring an empty-array filter that re-parses the header.
    numbered_lines = validated.selectExpr(
        "*", "posexplode_outer(lines) AS (index, line)"
    )
    data_lines = numbered_lines.filter("index >= header_no AND line != ''")
    # Wrap the split in a generator so it runs once, however many later filters read the fields.
    with_fields = data_lines.withColumn(
        "fields", F.explode(F.array(csv_text.split_fields(F.col("line"))))
    )
    loan_rows = with_fields.selectExpr(
        *keep,
        "index + 1 AS line_no",
        *(
            f"get(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(LOAN_COLUMNS)
        ),
    )
    return loan_rows.withColumns({name: cells.text(name) for name in LOAN_COLUMNS})
