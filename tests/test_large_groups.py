"""Compare operators that split skewed groups across tasks with pure-Python references."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.operators import corrections, gold
from duebook.operators.components import connected_components
from duebook.operators.groups import (
    MAX_ROWS_PER_GROUP,
    groups_within_size_limit,
    with_group_aggregates,
)
from duebook.operators.versions import sliced_versions, versions
from duebook.sources.local import create_local_df
from tests.support.checks import sort_rows, collect_sorted
from tests.support.rows import (
    change_row,
    create_changes_df,
    loan_row,
    month,
    create_silver_df,
)
from tests.support.session import with_settings


@pytest.fixture(scope="module")
def finely_split(spark):
    """Return a session that splits even tiny tables into many partitions and Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    return with_settings(spark, settings)


def test_group_aggregates_include_rows_from_all_partitions(finely_split):
    rows = [
        ("hot" if row_id % 3 else f"cold {row_id % 50}", row_id)
        for row_id in range(5000)
    ]
    df = create_local_df(finely_split, rows, {"key": "string", "id": "int"})
    aggregated_df = with_group_aggregates(df, ["key"], "id", {"total": (F.sum, "id")})
    totals = Counter()
    for key, row_id in rows:
        totals[key] += row_id
    assert collect_sorted(aggregated_df) == sort_rows(
        (key, row_id, totals[key]) for key, row_id in rows
    )


def reference_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_match_reference_on_chain_star_and_random_graphs(
    finely_split,
):
    rng = Random(0)
    chain_edges = list(pairwise(f"chain {i}" for i in range(400)))
    star_edges = [("hub", f"spoke\0{i}") for i in range(300)]
    random_edges = [
        (str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, ("loop", "loop")]
    edges_df = create_local_df(finely_split, edges, {"src": "string", "dst": "string"})

    members = defaultdict(list)
    for node, component in collect_sorted(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == sorted(map(sorted, reference_components(edges)))


def reference_versions(events):
    for _, key_events in groupby(sort_rows(events), key=lambda event: event[0]):
        changes = [
            next(run) for _, run in groupby(key_events, key=lambda event: event[3])
        ]
        changes = changes[1:] if changes[0][3] is None else changes
        end_times = [event[1] for event in changes[1:]] + [None]
        yield from ((*event, i + 1, end_times[i]) for i, event in enumerate(changes))


@pytest.mark.parametrize("number_versions", [versions, sliced_versions])
@pytest.mark.parametrize("chance_of_change", [0.7, 0.02])
def test_sliced_and_unsliced_versions_match_reference(
    finely_split, chance_of_change, number_versions
):
    rng = Random(1)
    events = [("hot", None, None, 1), ("other 3", None, None, 0)]
    for key, event_count in [
        ("hot", 600),
        ("quiet", 150),
        *((f"other {n}", n) for n in range(12)),
    ]:
        value = None
        for event_id in range(event_count):
            if rng.random() < chance_of_change:
                value = rng.choice([None, 0, 1])
            events.append((key, event_id // 7, event_id, value))
    rng.shuffle(events)
    schema = {"key": "string", "time": "int", "id": "int", "value": "int"}
    events_df = create_local_df(finely_split, events, schema)
    versions_df = number_versions(events_df, ["key"], "time", "id", "value")
    assert collect_sorted(versions_df) == list(reference_versions(events))


def test_label_history_is_complete_when_changes_exceed_group_size_limit(spark):
    change_ids = range(MAX_ROWS_PER_GROUP + 1)
    feed = [
        change_row(n, "2023-09-01", loan_row(overdue_amt=100 * (n // 2 % 2)))
        for n in change_ids
    ]
    changes_df = corrections.to_silver_changes(
        create_changes_df(spark, feed), [month(7)]
    )
    assert not groups_within_size_limit(
        changes_df, ["loan_id"]
    ) and groups_within_size_limit(changes_df, ["change_id"])

    history_df = corrections.label_history(
        gold.labels(create_silver_df(spark, [loan_row()])), changes_df
    )
    assert collect_sorted(history_df, "version_no", "label", "change_id") == [
        (n // 2 + 1, n // 2 % 2, n or None) for n in change_ids[::2]
    ]
