"""Test reading extracts and overwriting snapshot partitions in the stores."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook.jobs.layers import build_silver, ingest_bronze
from duebook.operators.silver import enforce_types
from duebook.sources import scratch
from duebook.sources.datamart import Datamart
from duebook.sources.extract import MissingColumnsError, read_extract
from duebook.sources.stores import BronzeStore, ParquetStore
from duebook.sources.writing import RowCounter, rebalance_for_write
from tests.support.checks import get_file_mtimes, sort_rows, collect_sorted
from tests.support.rows import HEADER, csv_file_row, loan_row, month, create_raw_df
from tests.support.session import with_settings

JULY, AUGUST = month(7), month(8)

# Synthetic strings that exercise CSV writer and reader edge cases.
EDGE_CASE_STRINGS = [
    " padded ",
    "\ttabbed\t",
    "00123",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "#comment",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\0nul",
    "\N{BYTE ORDER MARK}marked",
    "Ø分😀",
    "NULL",
    "x" * 50_000,
    None,
]


def create_range_df(spark, num_rows, snapshot_date):
    return spark.range(num_rows).withColumn("snapshot_date", F.lit(snapshot_date))


def create_range_store(spark, folder):
    return ParquetStore(spark, str(folder), {"id": "bigint", "snapshot_date": "date"})


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = create_range_store(spark, tmp_path / "store")
    seeded_store.replace(
        create_range_df(spark, 2, JULY).union(create_range_df(spark, 1, AUGUST)),
        [JULY, AUGUST],
    )
    return seeded_store


def test_bronze_round_trips_edge_case_strings(spark, mart):
    rows = [
        loan_row(text, tenure=text, balance=text) for text in [*EDGE_CASE_STRINGS, ""]
    ]
    ingest_bronze(create_raw_df(spark, rows), mart, [JULY])
    stored_rows = collect_sorted(mart.bronze.read(), "loan_id", "tenure", "balance")
    assert stored_rows == sort_rows((text,) * 3 for text in [*EDGE_CASE_STRINGS, None])


def test_bronze_preserves_blank_and_header_like_rows(spark, mart):
    columns = HEADER.split(",")[:-1]
    rows = [{"snapshot_date": "2023-7-1"}, loan_row(**{name: name for name in columns})]
    assert ingest_bronze(create_raw_df(spark, rows), mart, [JULY]) == {JULY: 2}
    assert collect_sorted(mart.bronze.read(), "loan_id") == [(None,), ("loan_id",)]
    for file in Path(mart.bronze.folder(JULY)).glob("*.csv"):
        assert file.read_text().splitlines()[0] == ",".join(columns)


def test_read_merges_schemas_across_snapshots(spark, mart):
    ingest_bronze(create_raw_df(spark, [loan_row("A", JULY)]), mart, [JULY])
    ingest_bronze(
        create_raw_df(spark, [loan_row("B", AUGUST, branch="north")]), mart, [AUGUST]
    )
    for day in (JULY, AUGUST):
        build_silver(mart, [day])
    for stored_df in (mart.bronze.read(), mart.silver.read_as_stored()):
        assert collect_sorted(stored_df, "loan_id", "branch") == [
            ("A", None),
            ("B", "north"),
        ]


def test_read_supports_mixed_compression_codecs(spark, mart):
    for number, compression in enumerate(BronzeStore.COMPRESSIONS, start=1):
        raw_df = create_raw_df(spark, [loan_row(compression, month(number))])
        ingest_bronze(raw_df, Datamart(spark, mart.root, compression), [month(number)])
    stored_df = mart.bronze.read()
    assert collect_sorted(stored_df, "loan_id") == sorted(zip(BronzeStore.COMPRESSIONS))
    assert {Path(file).suffix for file in stored_df.inputFiles()} == {
        ".csv",
        ".gz",
        ".lz4",
        ".snappy",
    }


def test_build_silver_raises_on_missing_bronze_snapshot_or_column(mart):
    with pytest.raises(FileNotFoundError, match="2023-07-01"):
        build_silver(mart, [JULY])
    partition_dir = Path(mart.bronze.folder(JULY))
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text("loan_id,customer_id\nA,C1\n")
    with pytest.raises(MissingColumnsError, match="due_amt"):
        build_silver(mart, [JULY])
    assert mart.silver.dates() == []


def test_silver_round_trips_pre_gregorian_dates(spark, mart):
    row = loan_row(loan_start_date="1582-10-10", due_amt=1, overdue_amt=24_000)
    ingest_bronze(create_raw_df(spark, [row]), mart, [JULY])
    build_silver(mart, [JULY])
    stored_rows = collect_sorted(
        mart.silver.read(), "loan_start_date", "first_missed_date"
    )
    assert stored_rows == [(date(1582, 10, 10), date(23, 7, 1))]


def test_replace_overwrites_only_requested_partitions(spark, store):
    august_mtimes = get_file_mtimes(store.folder(AUGUST))
    input_df = create_range_df(spark, 1, JULY).union(create_range_df(spark, 5, AUGUST))
    assert store.replace(input_df, [JULY]) == {JULY: 1}
    assert collect_sorted(store.read()) == [(0, JULY), (0, AUGUST)]
    assert get_file_mtimes(store.folder(AUGUST)) == august_mtimes


def test_replace_writes_empty_partition_for_date_without_rows(spark, store):
    assert store.replace(create_range_df(spark, 0, JULY), [JULY]) == {JULY: 0}
    assert store.dates() == [JULY, AUGUST]
    assert collect_sorted(store.read()) == [(0, AUGUST)]
    assert collect_sorted(store.read_as_stored([JULY])) == []


def test_failed_write_preserves_existing_snapshots(spark, store):
    original_rows = collect_sorted(store.read())
    failing_df = create_range_df(spark, 10, JULY).filter(
        "assert_true(id < 9, 'made-up fault') IS NULL"
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        store.replace(failing_df, [JULY, AUGUST], regroup=False)
    assert collect_sorted(store.read()) == original_rows


def test_retried_task_output_is_written_and_counted_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = create_range_df(spark, 100, JULY)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert store.replace(flaky_df, [JULY], regroup=False) == {JULY: 100}
    assert store.read([JULY]).count() == 100


def test_large_snapshot_is_written_by_multiple_tasks(spark, tmp_path):
    session = with_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    )
    store = create_range_store(session, tmp_path / "store")
    df = session.range(0, 80_000, numPartitions=8).withColumn(
        "snapshot_date", F.lit(JULY)
    )
    assert store.replace(df, [JULY]) == {JULY: 80_000}
    assert len(store.read().inputFiles()) == 8


def test_large_snapshot_keeps_multiple_partitions_without_aqe(spark):
    session = with_settings(spark, {"spark.sql.adaptive.enabled": False})
    df = session.range(0, 80_000, numPartitions=4)
    rebalanced_df = rebalance_for_write(
        df.withColumn("snapshot_date", F.lit(JULY)), "snapshot_date"
    )
    assert (
        collect_sorted(rebalanced_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(20_000,)] * 4
    )


def test_row_counter_is_exact_for_thousands_of_keys(spark):
    counter = RowCounter(
        spark.range(0, 30_000, numPartitions=7), F.col("id") % 10_000, most_keys=10_000
    )
    counter.rows.write.format("noop").mode("overwrite").save()
    assert counter.counts() == dict.fromkeys(range(10_000), 3)


@pytest.mark.parametrize(
    ("name", "opener"), [("loans.csv", open), ("loans.csv.gz", gzip.open)]
)
def test_csv_extract_columns_are_read_as_strings(spark, tmp_path, name, opener):
    text = csv_file_row(1, [loan_row("00123", tenure="10.0")])["csv_text"]
    with opener(tmp_path / name, "wt", encoding="utf-8-sig", newline="\r\n") as file:
        file.write(text.replace("customer_id", "Customer_ID"))
    extract_df = read_extract(spark, str(tmp_path / name))
    assert collect_sorted(extract_df, "loan_id", "customer_id", "tenure") == [
        ("00123", "C1", "10.0")
    ]


def test_unnamed_index_column_is_read_as_extra_column(spark, tmp_path):
    header, line = csv_file_row(1, [loan_row()])["csv_text"].splitlines()
    (tmp_path / "loans.csv").write_text(f",{header}\n0,{line}")
    extract_df = read_extract(spark, str(tmp_path / "loans.csv"))
    assert collect_sorted(extract_df) == [(*line.split(","), "0")]


def test_directory_of_monthly_csv_files_is_read_as_one_extract(spark, tmp_path):
    for day, rows in {
        JULY: [loan_row("A", JULY)],
        AUGUST: [],
        month(9): [loan_row("B")],
    }.items():
        (tmp_path / f"loans_{day}.csv").write_text(csv_file_row(1, rows)["csv_text"])
    assert collect_sorted(read_extract(spark, str(tmp_path), "csv"), "loan_id") == [
        ("A",),
        ("B",),
    ]

    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("due_amt,paid_amt", "paid_amt,due_amt")
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_extract(spark, str(tmp_path), "csv").collect()


def test_typed_extract_values_are_preserved(spark, tmp_path):
    typed_df = enforce_types(
        create_raw_df(spark, [loan_row(due_amt=333.33, balance=None)])
    )
    typed_df.write.parquet(str(tmp_path / "typed"))
    assert collect_sorted(
        enforce_types(read_extract(spark, str(tmp_path / "typed")))
    ) == collect_sorted(typed_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(f"file://{checkpoint_dir}/") for file in files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporary_table(spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3 and folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_rolling_table_keeps_only_latest_version(spark):
    with scratch.RollingTable() as table:
        first_df = table.replace(spark.range(3))
        second_df = table.replace(first_df.union(first_df))
        folders = [
            Path(df.inputFiles()[0].removeprefix("file://")).parent
            for df in (first_df, second_df)
        ]
        assert second_df.count() == 6 and [folder.exists() for folder in folders] == [
            False,
            True,
        ]
    assert not folders[1].exists()


def test_materialize_compacts_small_table_with_many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": 500,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    counts_df = (
        with_settings(spark, no_coalesce_conf)
        .range(9_000)
        .groupBy(F.col("id") % 3_000)
        .count()
    )
    materialized_df = scratch.materialize(counts_df)
    assert materialized_df.count() == 3_000
    assert len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
