"""Read the input tables of a data folder, each a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession

from duebook.schema import (
    CHANGE_COLUMNS,
    DELIVERY_COLUMNS,
    RAW_COLUMNS,
    Columns,
    to_ddl,
)
from duebook.sources.extract import read_extract
from duebook.sources.files import FileSystem

LOAN_DAILY = "lms_loan_daily"
LOAN_RESTATED = "lms_loan_restated"
LOAN_CHANGES = "lms_loan_changes"
CSV_FILES = "lms_csv_files"
LABEL_DEFINITIONS = "label_definitions"
SNAPSHOT_REQUESTS = "snapshot_requests"
BACKFILL_REQUESTS = "backfill_requests"

_RESTATED_EXTRAS = ("branch_code", "late_fee_amt", "collector_note")

DECLARED_COLUMNS: dict[str, Columns] = {
    LOAN_DAILY: RAW_COLUMNS,
    LOAN_RESTATED: {**RAW_COLUMNS, **dict.fromkeys(_RESTATED_EXTRAS, "string")},
    LOAN_CHANGES: {**CHANGE_COLUMNS, **RAW_COLUMNS},
    CSV_FILES: DELIVERY_COLUMNS,
    LABEL_DEFINITIONS: {
        "definition_id": "bigint",
        "dpd_threshold": "int",
        "label_mob": "int",
    },
    SNAPSHOT_REQUESTS: {"request_id": "bigint", "snapshot_arg": "string"},
    BACKFILL_REQUESTS: {
        "backfill_id": "bigint",
        "start_arg": "string",
        "end_arg": "string",
    },
}

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def load_extract(
    spark: SparkSession, data_dir: str, table: str = LOAN_DAILY
) -> DataFrame:
    """Load a loan extract, checking for the declared columns and keeping any extra ones."""
    return read_extract(spark, table_path(data_dir, table))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns of a table."""
    return spark.read.parquet(table_path(data_dir, table)).select(
        *DECLARED_COLUMNS[table]
    )


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive under a path, using the table's declared schema."""
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        folder, sep, name = path.rpartition("/")
        path = f"{folder}{sep}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(DECLARED_COLUMNS[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
