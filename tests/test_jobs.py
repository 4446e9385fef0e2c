"""Tests for which data the batch jobs write and which they leave unchanged."""

from datetime import timedelta
from pathlib import Path

import pytest

from duebook.jobs import inspection, intake, layers, snapshot
from duebook.jobs.audit import audit
from duebook.jobs.backfill import backfill, labels_with_run_no
from duebook.jobs.merge import merge_into_silver, relabel_merged
from duebook.policy import STANDARD_LABEL, LabelDefinition
from duebook.schema import CHANGE_ID
from duebook.sources import local, tables
from duebook.sources.datamart import Datamart
from duebook.sources.local import create_local_df
from tests.support.checks import get_file_mtimes, collect_sorted
from tests.support.rows import (
    change_row,
    create_changes_df,
    loan_row,
    month,
    create_raw_df,
    create_silver_df,
)

DATES = JUNE, JULY, AUGUST = month(6), month(7), month(8)

ROWS = [
    loan_row("A", JULY, overdue_amt=100),
    loan_row("A", JULY, overdue_amt=100),
    loan_row(None, "2023-7-1 00:00:00"),
    loan_row("B", AUGUST),
    loan_row("C", AUGUST, installment_num=3, overdue_amt=200),
    loan_row("D", "2023-07-15"),
    loan_row("E", "July"),
]

EARLY_LABEL = LabelDefinition(60, 3)

LABELS = [(None, 0, JULY), ("A", 1, JULY), ("A", 1, JULY), ("B", 0, AUGUST)]


@pytest.fixture(scope="module")
def source(spark):
    return create_raw_df(spark, ROWS)


def read_labels(mart):
    return collect_sorted(mart.gold.read(), "loan_id", "label", "snapshot_date")


def get_snapshot_mtimes(mart, *dates):
    stores = (mart.bronze, mart.silver, mart.gold)
    return get_file_mtimes(*(store.folder(day) for store in stores for day in dates))


def inject_write_failure(store, failure_date, monkeypatch):
    """Patch the store to write only one row for `failure_date`, then raise InterruptedError."""
    original_replace = store.replace

    def write_partial_and_fail(df, dates, **options):
        if failure_date not in dates:
            return original_replace(df, dates, **options)
        original_replace(df.limit(1), [failure_date], **options)
        raise InterruptedError

    monkeypatch.setattr(store, "replace", write_partial_and_fail)


def test_backfill_matches_per_date_snapshot_jobs(spark, source, mart, tmp_path):
    assert backfill(source, mart, DATES) == {
        JUNE: (0, 0, 0),
        JULY: (3, 3, 3),
        AUGUST: (2, 2, 1),
    }
    assert read_labels(mart) == LABELS

    per_date_mart = Datamart(spark, str(tmp_path / "stepwise"))
    for day in ("2023-07-01", "2023-8-1"):
        snapshot.ingest_bronze_snapshot(source, per_date_mart, day)
        snapshot.silver_snapshot(per_date_mart, day)
        snapshot.gold_snapshot(per_date_mart, day)
    for layer in ("bronze", "silver", "gold"):
        assert collect_sorted(getattr(per_date_mart, layer).read()) == collect_sorted(
            getattr(mart, layer).read()
        )


def test_backfill_without_shuffle_handles_unsorted_source(source, mart):
    backfill(source, mart, [JULY, AUGUST], in_date_order=True)
    assert read_labels(mart) == LABELS


def test_malformed_date_raises_without_writing(source, mart):
    with pytest.raises(ValueError, match="real day"):
        snapshot.ingest_bronze_snapshot(source, mart, "2023-02-30")
    for job in (snapshot.silver_snapshot, snapshot.gold_snapshot):
        with pytest.raises(ValueError, match="yyyy-m-d"):
            job(mart, "01/07/2023")
    assert not Path(mart.root).exists()


def test_rerun_overwrites_only_requested_partitions_in_every_layer(spark, source, mart):
    backfill(source, mart, DATES)
    august_mtimes = get_snapshot_mtimes(mart, AUGUST)
    restated_df = create_raw_df(
        spark, [loan_row("F", JUNE, branch="north"), loan_row("G", AUGUST)]
    )
    backfill(restated_df, mart, [JUNE, JULY])

    assert read_labels(mart) == [("B", 0, AUGUST), ("F", 0, JUNE)]
    assert get_snapshot_mtimes(mart, AUGUST) == august_mtimes
    assert collect_sorted(inspection.count_stored_rows(mart, [*DATES, month(9)])) == [
        (JUNE, 1, 1, 1),
        (JULY, 0, 0, 0),
        (AUGUST, 2, 2, 1),
        (month(9), 0, 0, 0),
    ]


def test_interrupted_backfill_resumes_from_failed_date(source, mart, monkeypatch):
    inject_write_failure(mart.gold, JULY, monkeypatch)
    with pytest.raises(InterruptedError):
        backfill(source, mart, DATES, resume=True, dates_per_step=1)
    assert len(read_labels(mart)) == 1
    monkeypatch.undo()

    june_mtimes = get_snapshot_mtimes(mart, JUNE)
    assert list(backfill(source, mart, DATES, resume=True)) == [JULY, AUGUST]
    assert read_labels(mart) == LABELS
    assert get_snapshot_mtimes(mart, JUNE) == june_mtimes
    assert collect_sorted(labels_with_run_no(mart), "run_no") == [(2,)] * 4

    mart_mtimes = get_file_mtimes(mart.root)
    assert backfill(source, mart, DATES, resume=True) == {}
    assert get_file_mtimes(mart.root) == mart_mtimes


def test_interrupted_rerun_marks_date_incomplete(source, mart, monkeypatch):
    backfill(source, mart, [JULY, AUGUST])
    inject_write_failure(mart.bronze, JULY, monkeypatch)
    with pytest.raises(InterruptedError):
        backfill(source, mart, [JULY])
    monkeypatch.undo()
    assert backfill(source, mart, [JULY, AUGUST], resume=True) == {JULY: (3, 3, 3)}


def test_resume_with_different_label_definition_reprocesses_dates(source, mart):
    backfill(source, mart, [AUGUST], resume=True)
    backfill(source, mart, [AUGUST], LabelDefinition(60, 3), resume=True)
    assert read_labels(mart) == [("C", 1, AUGUST)]


def test_relabel_clears_stale_labels_and_preserves_upstream_layers(source, mart):
    backfill(source, mart, [JULY, AUGUST])
    upstream_mtimes = get_file_mtimes(mart.bronze.root, mart.silver.root)
    assert layers.relabel(mart, LabelDefinition(60, 3)) == {JULY: 0, AUGUST: 1}
    assert collect_sorted(mart.gold.read()) == [("C", "C1", 1, "60dpd_3mob", AUGUST)]
    assert get_file_mtimes(mart.bronze.root, mart.silver.root) == upstream_mtimes


def read_label_definitions(mart):
    return {name for (name,) in collect_sorted(mart.gold.read(), "label_def")}


@pytest.fixture
def both_ages(spark):
    return create_raw_df(
        spark, [loan_row(on=day, installment_num=n) for day in DATES for n in (3, 6)]
    )


def test_relabelled_store_enforces_single_label_definition(both_ages, mart):
    backfill(both_ages, mart, [JUNE])
    layers.relabel(mart, EARLY_LABEL)
    assert list(backfill(both_ages, mart, [JUNE, JULY], resume=True)) == [JULY]
    assert read_label_definitions(mart) == {EARLY_LABEL.name}

    mart_mtimes = get_file_mtimes(mart.root)
    with pytest.raises(layers.MixedDefinitionsError, match="30dpd_6mob and 60dpd_3mob"):
        backfill(both_ages, mart, [AUGUST], STANDARD_LABEL)
    with pytest.raises(layers.MixedDefinitionsError):
        snapshot.gold_snapshot(mart, "2023-07-01", STANDARD_LABEL)
    assert get_file_mtimes(mart.root) == mart_mtimes

    reprocessed = backfill(
        both_ages, mart, DATES, STANDARD_LABEL, resume=True, dates_per_step=2
    )
    assert tuple(reprocessed) == DATES and read_label_definitions(mart) == {
        STANDARD_LABEL.name
    }


def test_interrupted_relabel_blocks_backfill_until_completed(
    both_ages, mart, monkeypatch
):
    backfill(both_ages, mart, [JUNE, JULY])
    inject_write_failure(mart.gold, JULY, monkeypatch)
    with pytest.raises(InterruptedError):
        layers.relabel(mart, EARLY_LABEL)
    monkeypatch.undo()
    with pytest.raises(layers.MixedDefinitionsError):
        backfill(both_ages, mart, [AUGUST])
    layers.relabel(mart, EARLY_LABEL)
    backfill(both_ages, mart, [AUGUST])
    assert read_label_definitions(mart) == {EARLY_LABEL.name}


def test_overwriting_only_upstream_layer_marks_date_incomplete(source, mart):
    backfill(source, mart, DATES)
    snapshot.ingest_bronze_snapshot(source, mart, "2023-06-01")
    snapshot.silver_snapshot(mart, "2023-07-01")
    snapshot.silver_snapshot(mart, "2023-08-01")
    snapshot.gold_snapshot(mart, "2023-08-01")
    assert list(backfill(source, mart, DATES, resume=True)) == [JUNE, JULY]


def test_rebuilding_one_label_definition_preserves_others(spark, mart):
    early_label = LabelDefinition(60, 3)
    layers.build_definitions(
        create_silver_df(spark, ROWS), mart, DATES, [early_label, STANDARD_LABEL]
    )
    early_mtimes = get_file_mtimes(
        f"{mart.definitions.root}/label_def={early_label.name}"
    )

    subset_df = create_silver_df(spark, [loan_row("B", AUGUST)])
    counts = layers.build_definitions(subset_df, mart, DATES, [STANDARD_LABEL])
    assert counts == {"30dpd_6mob": {JUNE: 0, JULY: 0, AUGUST: 1}}
    stored = collect_sorted(mart.definitions.read(), "loan_id", "label_def")
    assert stored == [("B", "30dpd_6mob"), ("C", "60dpd_3mob")]
    assert (
        get_file_mtimes(f"{mart.definitions.root}/label_def={early_label.name}")
        == early_mtimes
    )


def test_rejected_requests_write_nothing_and_do_not_block_valid_requests(
    spark, source, mart
):
    requests = enumerate(["2023-07-15", "2023-7-15", "2023-06-01", " 2023-07-01", None])
    requests_df = create_local_df(
        spark, requests, tables.DECLARED_COLUMNS[tables.SNAPSHOT_REQUESTS]
    )
    results_df = intake.process_snapshot_requests(requests_df, source, mart)
    assert collect_sorted(results_df, "request_id", "accepted", "row_count") == [
        (0, True, 1),
        (1, True, 1),
        (2, True, 0),
        (3, False, None),
        (4, False, None),
    ]
    assert mart.bronze.dates() == [JUNE, JULY.replace(day=15)]
    assert collect_sorted(mart.bronze.read(), "loan_id") == [("D",)]


def test_large_request_queue_is_batched_without_spark_job_per_date(
    spark, source, mart, monkeypatch
):
    monkeypatch.setattr(local, "ARGUMENTS_PER_CHUNK", 40)
    days = [JUNE + timedelta(days=offset) for offset in range(100)]
    requests = enumerate(map(str, days))
    requests_df = create_local_df(
        spark, requests, tables.DECLARED_COLUMNS[tables.SNAPSHOT_REQUESTS]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "long queue")
    results_df = intake.process_snapshot_requests(requests_df, source, mart)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    row_counts = {JULY: 3, JULY.replace(day=15): 1, AUGUST: 2}
    assert collect_sorted(results_df, "snapshot_date", "row_count") == [
        (d, row_counts.get(d, 0)) for d in days
    ]
    assert mart.bronze.dates() == days and mart.bronze.read().count() == 6
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long queue")) < 25


def test_quarantine_runs_are_stored_separately(source, mart):
    first_run_df = intake.quarantine(source, mart, DATES)
    second_run_df = intake.quarantine(source, mart, [AUGUST])
    assert collect_sorted(first_run_df, "loan_id", "snapshot_date", "reason") == [
        ("D", "2023-07-15", "mid_month"),
        ("E", "July", "unreadable_date"),
    ]
    assert second_run_df.count() == 5


OLDER_CHANGES = [
    change_row(9, "2023-09-01", loan_row("A", JULY, overdue_amt=300)),
    change_row(8, "2023-09-01", loan_row("B", AUGUST, overdue_amt=300)),
    change_row(1, "2023-10-01", loan_row("new", JULY, overdue_amt=300)),
]
NEWER_CHANGES = [
    change_row(2, "2023-10-01", loan_row("A", JULY, overdue_amt=None)),
    change_row(3, "2023-10-01", loan_row("B", AUGUST), is_deleted=True),
    change_row(4, "2023-10-01", loan_row("C", AUGUST), is_deleted=True),
    change_row(5, "2023-10-01", loan_row("new", JULY, overdue_amt=100)),
    change_row(6, "2023-10-01", loan_row(None, JUNE), is_deleted=True),
    change_row(7, "2023-10-01", loan_row("A", month(9))),
]


@pytest.mark.parametrize("room", [2**20, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    "feeds",
    [(OLDER_CHANGES, NEWER_CHANGES), (NEWER_CHANGES * 2, OLDER_CHANGES)],
    ids=["in order", "late"],
)
def test_merge_keeps_latest_change_regardless_of_arrival_order(
    spark, mart, feeds, room
):
    rows = [*ROWS, loan_row(None, JUNE), loan_row("kept", JULY, branch="north")]
    layers.load_silver(create_raw_df(spark, rows), mart, DATES)
    june_mtimes = get_file_mtimes(mart.silver.folder(JUNE))
    row_counts = {}
    for feed in feeds:
        row_counts |= merge_into_silver(
            create_changes_df(spark, feed), mart, most_broadcast_bytes=room
        )

    assert row_counts == {JULY: 4, AUGUST: 0}
    merged_df = mart.silver.read(extras={**CHANGE_ID, "branch": "string"})
    assert collect_sorted(
        merged_df, "snapshot_date", "loan_id", "dpd", "change_id", "branch"
    ) == [
        (JUNE, None, 0, None, None),
        (JULY, None, 0, None, None),
        (JULY, "A", 0, 2, None),
        (JULY, "kept", 0, None, "north"),
        (JULY, "new", 30, 5, None),
    ]
    assert get_file_mtimes(mart.silver.folder(JUNE)) == june_mtimes


def read_silver(mart):
    return collect_sorted(
        mart.silver.read(extras=CHANGE_ID), "loan_id", "dpd", "change_id"
    )


def test_changes_are_deferred_until_month_is_loaded_and_survive_rebuild(
    spark, source, mart, caplog
):
    caplog.set_level("INFO", "duebook")
    backfill(source, mart, [JULY])
    mid_month = change_row(0, "2023-09-01", loan_row("D", "2023-07-15"))
    assert merge_into_silver(
        create_changes_df(spark, [*OLDER_CHANGES, mid_month]), mart
    ) == {JULY: 3}
    assert "1 changes wait for their month, and 1 to other days" in caplog.text

    backfill(source, mart, [JULY, AUGUST])
    corrected = [
        (None, 0, None),
        ("A", 91, 9),
        ("B", 92, 8),
        ("C", 61, None),
        ("new", 91, 1),
    ]
    assert read_silver(mart) == corrected
    assert ("B", 1, AUGUST) in read_labels(mart)


@pytest.mark.parametrize("room", [2**20, 0], ids=["broadcast", "shuffled"])
def test_interrupted_merge_completes_on_retry_and_replay_is_noop(
    spark, source, mart, monkeypatch, room
):
    backfill(source, mart, DATES)
    changes_df = create_changes_df(spark, OLDER_CHANGES + NEWER_CHANGES)
    monkeypatch.setattr(mart.silver, "replace", None)
    with pytest.raises(TypeError):
        merge_into_silver(changes_df, mart, room)
    monkeypatch.undo()
    assert merge_into_silver(changes_df, mart, room) == {JULY: 3, AUGUST: 0}
    assert relabel_merged(mart) == {JULY: 3, AUGUST: 0}

    mart_mtimes = get_file_mtimes(mart.root)
    for replayed_df in (changes_df, create_changes_df(spark, OLDER_CHANGES)):
        assert merge_into_silver(replayed_df, mart, room) == relabel_merged(mart) == {}
    assert get_file_mtimes(mart.root) == mart_mtimes


def test_merge_takes_extra_columns_from_feed_and_zero_fills_numerics(spark, mart):
    rows = [loan_row(loan_id, late_fee_amt=5, branch="north") for loan_id in "ABC"]
    layers.load_silver(create_raw_df(spark, rows), mart, [JULY])
    merge_into_silver(
        create_changes_df(spark, [change_row(1, "2023-09-01", loan_row("A"))]), mart
    )
    changes_with_extras = [
        change_row(2, "2023-09-01", loan_row("B", late_fee_amt="7.5", branch="south")),
        change_row(3, "2023-09-01", loan_row("C", late_fee_amt="NaN")),
    ]
    merge_into_silver(create_changes_df(spark, changes_with_extras), mart)
    assert collect_sorted(
        mart.silver.read_as_stored(), "loan_id", "late_fee_amt", "branch"
    ) == [
        ("A", 0, None),
        ("B", 7.5, "south"),
        ("C", 0, None),
    ]


def test_audit_detects_stale_labels_without_modifying_layers(spark, source, mart):
    backfill(source, mart, [JULY])
    assert collect_sorted(audit(source, mart, [JUNE, JULY]), "in_step") == [(True,)] * 6
    merge_into_silver(
        create_changes_df(spark, [change_row(1, "2023-09-01", loan_row("A"))]), mart
    )
    july_mtimes = get_snapshot_mtimes(mart, JULY)

    # The row counts in each tuple are: stored, expected, missing, surplus.
    assert collect_sorted(
        audit(source, mart, DATES).filter("NOT in_step").drop("in_step")
    ) == [
        (JULY, "gold", 3, 2, 1, 2),
        (JULY, "silver", 2, 3, 2, 1),
        (AUGUST, "bronze", 0, 2, 2, 0),
    ]
    unmatched_df = spark.read.parquet(f"{max(Path(mart.audits).iterdir())}/gold")
    assert collect_sorted(
        unmatched_df, "layer", "loan_id", "label", "side", "copies"
    ) == [
        ("gold", "A", 0, "missing", 1),
        ("gold", "A", 1, "surplus", 2),
    ]
    assert get_snapshot_mtimes(mart, JULY) == july_mtimes


def test_bronze_types_are_inferred_from_values(spark, mart, caplog):
    caplog.set_level("INFO", "duebook")
    fees = {JUNE: [" +7", "1" * 30], JULY: [None, ""], AUGUST: ["7", "NaN"]}
    rows = [
        loan_row(on=day, Fee=fee, note=fee or " ") for day in DATES for fee in fees[day]
    ]
    layers.ingest_bronze(create_raw_df(spark, rows), mart, [*DATES, month(9)])
    assert collect_sorted(
        inspection.infer_bronze_types(mart).filter("column_name = 'fee'")
    ) == [
        (JUNE, "fee", 2, "integer", False, True),
        (JULY, "fee", 0, "empty", False, True),
        (AUGUST, "fee", 2, "number", True, True),
    ]
    assert {"numeric extra columns: fee", "extra columns of text: note"} <= set(
        caplog.messages
    )
    layers.build_silver(mart, DATES)
    assert "extra columns left as text: Fee, note" in caplog.messages


def test_describe_snapshot_profiles_columns_as_stored_in_each_layer(spark, mart):
    rows = [loan_row(balance=text) for text in ("0", "-0.0", "N/A", "", "1")]
    backfill(create_raw_df(spark, rows), mart, [JUNE, JULY])

    def get_balance_profile(layer, day):
        profile_df = inspection.describe_snapshot(mart, layer, day)
        return tuple(profile_df.filter("column_name = 'balance'").first())[2:]

    assert get_balance_profile("bronze", "2023-7-1") == ("string", 5, 1, 4)
    assert get_balance_profile("silver", "2023-7-1") == ("float", 5, 0, 2)
    assert get_balance_profile("silver", "2023-6-1") == ("float", 0, 0, 0)
    with pytest.raises(ValueError, match="yyyy-m-d"):
        get_balance_profile("silver", "July")
