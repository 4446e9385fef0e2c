"""Read the loan extract from a Parquet table or from CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.schema import LOAN_COLUMNS, quoted
from duebook.sources.files import FileSystem

FORMATS = ("parquet", "csv")

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal, whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing declared loan columns."""


def conform_columns(df: DataFrame) -> DataFrame:
    """Select the declared columns with lower-case names, followed by any extra columns."""
    if df.columns[: len(LOAN_COLUMNS)] == list(LOAN_COLUMNS):
        return df
    source_names = {name.lower(): name for name in reversed(df.columns)}
    missing = [name for name in LOAN_COLUMNS if name not in source_names]
    if missing:
        raise MissingColumnsError(f"the loan extract lacks {', '.join(missing)}")
    declared_exprs = [
        f"{quoted(source_names[name])} AS {name}" for name in LOAN_COLUMNS
    ]
    extra_exprs = [
        quoted(name) for name in df.columns if name.lower() not in LOAN_COLUMNS
    ]
    return df.selectExpr(*declared_exprs, *extra_exprs)


def read_extract(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the extract with all columns as strings.

    ``file_format`` is ``parquet`` or ``csv`` and is inferred from the extension if omitted. CSV
    schema inference is disabled: it needs an extra pass and strips leading zeros from ids.
    Set ``multi_line`` only if values contain line breaks, since such files are not splittable.
    """
    has_csv_extension = path.rstrip("/").lower().endswith((".csv", ".csv.gz"))
    match file_format or ("csv" if has_csv_extension else "parquet"):
        case "csv":
            # All files in a directory must have the same header. Spark's header validation
            # rejects unnamed columns, so skip it for a single file.
            is_single_file = FileSystem(spark, path).is_file(path)
            reader = spark.read.options(
                **CSV_OPTIONS, multiLine=multi_line, enforceSchema=is_single_file
            )
            df = reader.csv(path)
        case "parquet":
            df = spark.read.parquet(path)
        case _:
            raise ValueError(f"can't read an extract as {file_format}")
    casts = {
        name: F.col(quoted(name)).cast("string")
        for name, dtype in df.dtypes
        if dtype != "string"
    }
    return conform_columns(df.withColumns(casts) if casts else df)
