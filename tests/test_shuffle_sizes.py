"""Test that jobs affecting only a few rows avoid shuffling the full table."""

from hashlib import sha512

import pytest
from pyspark.sql import functions as F

from duebook.jobs.layers import load_silver
from duebook.jobs.merge import merge_into_silver
from duebook.operators import membership
from duebook.operators.profiles import diff_rows
from duebook.sources.datamart import Datamart
from duebook.sources.local import create_local_df
from tests.support.checks import sort_rows, collect_sorted
from tests.support.rows import (
    change_row,
    create_changes_df,
    loan_row,
    month,
    create_raw_df,
)
from tests.support.session import with_settings
from tests.support.work import stages_run

# Synthetic IDs that are long and compress poorly.
LOAN_IDS = [sha512(str(number).encode()).hexdigest() for number in range(3000)]
ID_BYTES = sum(map(len, LOAN_IDS))


def test_diff_rows_avoids_shuffling_matched_rows_in_full(spark):
    stored_df = create_raw_df(
        spark, [loan_row(loan) for loan in [*LOAN_IDS[1:], LOAN_IDS[1], LOAN_IDS[1]]]
    )
    expected_df = create_raw_df(spark, [loan_row(loan) for loan in LOAN_IDS])
    with stages_run(spark) as stages:
        diffs = collect_sorted(
            diff_rows(stored_df, expected_df, stored_df.columns),
            "side",
            "loan_id",
            "copies",
        )
    assert diffs == [("missing", LOAN_IDS[0], 1), ("surplus", LOAN_IDS[1], 2)]
    assert 0 < sum(stage.shuffled_bytes for stage in stages) < ID_BYTES / 2


def test_diff_rows_respects_null_positions_and_ignores_sign_of_zero(spark):
    schema = {"a": "float", "b": "float"}
    stored_df = create_local_df(
        spark, [(1.0, None), (-0.0, 2.0), (-0.0, 2.0), (None, None)], schema
    )
    expected_df = create_local_df(
        spark, [(None, 1.0), (0.0, 2.0), (None, None)], schema
    )
    assert collect_sorted(diff_rows(stored_df, expected_df, list(schema))) == [
        (None, 1.0, "missing", 1),
        (0.0, 2.0, "surplus", 1),
        (1.0, None, "surplus", 1),
    ]


def test_merge_without_broadcast_avoids_shuffling_unchanged_rows(spark, tmp_path):
    no_broadcast_session = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    mart = Datamart(no_broadcast_session, str(tmp_path / "mart"))
    load_silver(
        create_raw_df(no_broadcast_session, [loan_row(loan) for loan in LOAN_IDS]),
        mart,
        [month(7)],
    )
    changes = [
        change_row(1, "2023-09-01", loan_row(LOAN_IDS[0]), is_deleted=True),
        change_row(2, "2023-09-01", loan_row(LOAN_IDS[1], overdue_amt=100)),
    ]
    with stages_run(spark) as stages:
        merge_into_silver(
            create_changes_df(no_broadcast_session, changes),
            mart,
            most_broadcast_bytes=0,
        )
    merged = collect_sorted(mart.silver.read(), "loan_id", "dpd")
    assert merged == sort_rows(
        [(LOAN_IDS[1], 30), *((loan, 0) for loan in LOAN_IDS[2:])]
    )
    assert 0 < sum(stage.shuffled_bytes for stage in stages) < ID_BYTES / 10


@pytest.mark.parametrize(
    ("words", "most_others"), [(membership.MOST_WORDS, 200), (2, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(membership, "MOST_WORDS", words)
    key = F.xxhash64("id")
    might_contain = membership.bloom_might_contain(
        key, spark.range(1000).select(key.alias("key"))
    )
    matched_ids = [
        number
        for (number,) in collect_sorted(spark.range(11_000).filter(might_contain))
    ]
    assert (
        matched_ids[:1000] == list(range(1000))
        and len(matched_ids) <= 1000 + most_others
    )
