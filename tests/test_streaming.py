"""Test streaming jobs across micro-batches with restarts, replays, late data and duplicates."""

from itertools import count
from pathlib import Path

import pytest

from duebook.jobs.backfill import backfill
from duebook.jobs.layers import relabel
from duebook.jobs.merge import merge_into_silver, relabel_merged
from duebook.operators.gold import labels
from duebook.policy import LabelDefinition
from duebook.sources import tables
from duebook.streaming.labels import LabelAppender, LabelUpserter
from duebook.streaming.monitors import BadRateCurve, DailyChangeCounts, Watchlist
from tests.support.checks import get_file_mtimes, collect_sorted
from tests.support.rows import (
    change_row,
    create_changes_df,
    loan_row,
    month,
    create_raw_df,
    create_silver_df,
    write_table,
)

DATES = [month(number) for number in range(1, 13)]
JUNE, JULY, AUGUST = DATES[5:8]


class Inbox:
    """Write files to a streaming source directory and restart the job for each one."""

    def __init__(self, base_dir, table, job):
        self.folder = base_dir / "inbox"
        self.table = table
        self.job = job
        self.folder.mkdir()
        self._numbers = count()

    def deliver(self, *rows):
        write_table(self.folder / f"{next(self._numbers)}.parquet", self.table, rows)
        return self._catch_up()

    def replay_last_batch(self):
        """Rerun the last batch, simulating a crash between the sink write and checkpoint commit."""
        commits_dir = Path(self.job.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}*"),
        ]:
            path.unlink()
        return self._catch_up()

    def _catch_up(self):
        return self.job.catch_up(
            tables.read_stream(self.job.spark, str(self.folder), self.table)
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_labels_are_appended_exactly_once(spark, tmp_path, folder):
    job = LabelAppender(spark, folder, JULY)
    inbox = Inbox(tmp_path, tables.LOAN_DAILY, job)
    assert (
        collect_sorted(
            inbox.deliver(loan_row("too early", JUNE), loan_row("mid", "2023-07-15"))
        )
        == []
    )
    inbox.deliver(loan_row("A", month(99), overdue_amt=200))
    inbox.deliver(loan_row("late", JULY), loan_row("late", JULY))
    stored_rows = collect_sorted(inbox.replay_last_batch(), "loan_id", "label")
    assert stored_rows == [("A", 1), ("late", 0), ("late", 0)]
    assert job.store.dates() == [JULY, month(99)]


def test_bad_rate_curve_is_published_after_each_batch(spark, tmp_path, folder):
    inbox = Inbox(tmp_path, tables.LOAN_DAILY, BadRateCurve(spark, folder, DATES))
    assert collect_sorted(inbox.deliver(loan_row(overdue_amt=100))) == [(6, 1, 1, 1.0)]
    inbox.deliver(
        loan_row(None, month(1)), loan_row("too new", loan_start_date="2024-01-01")
    )
    assert collect_sorted(inbox.replay_last_batch()) == [(6, 2, 1, 0.5)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_processes_new_files(spark, tmp_path, folder):
    job = BadRateCurve(spark, folder, DATES)
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    query = job.start(
        tables.read_stream(spark, str(source_dir), tables.LOAN_DAILY), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(job.result()) == []
        write_table(tmp_path / "whole.parquet", tables.LOAN_DAILY, [loan_row()])
        (source_dir / "whole.parquet").hardlink_to(tmp_path / "whole.parquet")
        query.processAllAvailable()
        assert collect_sorted(job.result()) == [(6, 1, 0, 0.0)]
    finally:
        query.stop()


def test_change_counts_ignore_late_duplicates(spark, tmp_path, folder):
    inbox = Inbox(tmp_path, tables.LOAN_CHANGES, DailyChangeCounts(spark, folder))
    first_change = change_row(1, "2023-08-01T23:59", loan_row(on=JULY))
    inbox.deliver(*[first_change] * 50, change_row(2, "2030-01-01", loan_row(on=None)))
    inbox.deliver(
        first_change,
        change_row(3, "2023-08-01T00:00", loan_row(on=JUNE), is_deleted=True),
    )
    assert collect_sorted(inbox.replay_last_batch()) == [
        (AUGUST, 2, 1, 1),
        (month(85), 1, 0, 0),
    ]


def test_changes_are_deduplicated_before_state_store(spark, tmp_path, folder):
    job = DailyChangeCounts(spark, folder)
    inbox = Inbox(tmp_path, tables.LOAN_CHANGES, job)
    skewed_changes = [
        change_row(change_id, "2023-08-01", loan_row())
        for change_id in [1] * 3_000 + [2, 1, 3]
    ]
    write_table(inbox.folder / "flood.parquet", inbox.table, skewed_changes)
    query = job.start(tables.read_stream(spark, str(inbox.folder), inbox.table))
    query.awaitTermination()
    operators = query.recentProgress[0].stateOperators
    (state,) = (operator for operator in operators if operator.operatorName == "dedupe")
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )
    assert collect_sorted(job.result(), "change_count") == [(3,)]


def test_watchlist_alerts_only_on_state_changes(spark, tmp_path, folder):
    job = Watchlist(spark, folder, DATES)
    inbox = Inbox(tmp_path, tables.LOAN_DAILY, job)
    initial_rows = [
        loan_row(loan, JULY, overdue_amt=200)
        for loan in ("repeated", "revised", "deeper")
    ]
    inbox.deliver(*initial_rows, loan_row("good"))
    inbox.deliver(
        loan_row("repeated", JULY, overdue_amt=200),
        loan_row("repeated", JULY, overdue_amt=100),
        loan_row("revised", JUNE, overdue_amt=100),
        loan_row("deeper", JULY, overdue_amt=300),
    )
    assert collect_sorted(inbox.replay_last_batch()) == [
        ("deeper", JULY, 91, JULY, 1),
        ("repeated", JULY, 61, JULY, 1),
        ("revised", JUNE, 31, JULY, 2),
    ]
    assert collect_sorted(job.alerts.batch(1), "loan_id") == [("deeper",), ("revised",)]


def test_upsert_ignores_stale_changes(spark, tmp_path, mart):
    rows = [
        loan_row("A"),
        loan_row("A"),
        loan_row(None),
        loan_row("B", AUGUST),
        loan_row(on=JUNE),
    ]
    mart.gold.replace(labels(create_silver_df(spark, rows)), [JUNE, JULY, AUGUST])
    june_mtimes = get_file_mtimes(mart.gold.folder(JUNE))
    inbox = Inbox(tmp_path, tables.LOAN_CHANGES, LabelUpserter(mart))
    expected = [(JUNE, "A", 0, None), (JULY, None, 0, None), (JULY, "A", 1, 1)]

    def collect_labels(df):
        return collect_sorted(df, "snapshot_date", "loan_id", "label", "change_id")

    newer_changes = [
        change_row(1, "2023-10-01", loan_row("A", overdue_amt=100)),
        change_row(2, "2023-10-01", loan_row("B", AUGUST), is_deleted=True),
        change_row(3, "2023-10-01", loan_row("C", installment_num=7)),
    ]
    assert collect_labels(inbox.deliver(*newer_changes)) == expected
    older_changes = [
        change_row(7, "2023-09-01", loan_row("A")),
        change_row(8, "2023-09-01", loan_row("B", AUGUST)),
        change_row(9, "2023-09-01", loan_row("C")),
    ]
    assert collect_labels(inbox.deliver(*older_changes)) == expected
    assert collect_labels(inbox.replay_last_batch()) == expected
    assert get_file_mtimes(mart.gold.folder(JUNE)) == june_mtimes


def test_streamed_change_is_applied_on_backfill_and_relabel(spark, tmp_path, mart):
    source_df = create_raw_df(spark, [loan_row("A", JULY), loan_row("B", AUGUST)])
    backfill(source_df, mart, [JULY])
    job = LabelUpserter(mart)
    early_change = change_row(1, "2023-08-02", loan_row("B", AUGUST, overdue_amt=300))
    Inbox(tmp_path, tables.LOAN_CHANGES, job).deliver(early_change)

    expected = [("A", 0, None), ("B", 1, 1)]
    backfill(source_df, mart, [AUGUST])
    assert collect_sorted(job.result(), "loan_id", "label", "change_id") == expected
    relabel(mart, LabelDefinition(90, 6))
    assert collect_sorted(job.result(), "loan_id", "label", "change_id") == expected


def test_upsert_does_not_rewrite_unchanged_partitions(spark, tmp_path, mart):
    backfill(
        create_raw_df(spark, [loan_row("A", JULY), loan_row("B", AUGUST)]),
        mart,
        [JULY, AUGUST],
    )
    inbox = Inbox(tmp_path, tables.LOAN_CHANGES, LabelUpserter(mart))
    august_mtimes = get_file_mtimes(mart.gold.folder(AUGUST))
    inbox.deliver(
        change_row(1, "2023-10-01", loan_row("A", JULY, overdue_amt=100)),
        change_row(2, "2023-10-01", loan_row("older", AUGUST, installment_num=7)),
        change_row(3, "2023-10-01", loan_row("unknown", AUGUST), is_deleted=True),
    )
    assert get_file_mtimes(mart.gold.folder(AUGUST)) == august_mtimes
    gold_mtimes = get_file_mtimes(mart.gold.root)
    assert collect_sorted(inbox.replay_last_batch(), "loan_id", "label") == [
        ("A", 1),
        ("B", 0),
    ]
    assert get_file_mtimes(mart.gold.root) == gold_mtimes


def test_streamed_change_does_not_overwrite_newer_merged_change(spark, tmp_path, mart):
    backfill(create_raw_df(spark, [loan_row()]), mart, [JULY])
    newer_change = change_row(2, "2023-10-01", loan_row(overdue_amt=100))
    merge_into_silver(create_changes_df(spark, [newer_change]), mart)
    relabel_merged(mart)
    inbox = Inbox(tmp_path, tables.LOAN_CHANGES, LabelUpserter(mart))
    assert collect_sorted(
        inbox.deliver(change_row(1, "2023-09-01", loan_row())), "label"
    ) == [(1,)]
