"""Test the data skew helpers and the structure of the physical plans."""

import io
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import plans
from duebook.llm.support import fetching
from duebook.llm.support.skew import (
    SaltedGroups,
    add_salted_row_number,
    replicate_to_tiles,
)
from duebook.llm.support.tasks import map_groups
from tests.support.checks import collect_sorted
from tests.support.session import with_settings

NUM_ROWS = 6_000
KEYS = [-1 if i % 3 == 0 else i % 500 for i in range(NUM_ROWS)]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, with AQE and auto-broadcast off."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        "spark.sql.shuffle.partitions": 32,
    }
    ids_df = with_settings(spark, settings).range(NUM_ROWS)
    return ids_df.selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")


def max_rows_per_task(df):
    partition_ids = collect_sorted(
        df.withColumn("task", F.spark_partition_id()), "task"
    )
    return max(Counter(partition_ids).values())


def test_salted_aggregate_join_spreads_hot_key_across_tasks(skewed):
    groups = SaltedGroups(skewed, ["key"], spread_by=["id"])
    sizes = Counter(KEYS)
    joined_df = groups.join(groups.agg(F.count("*").alias("size")))
    assert collect_sorted(joined_df, "id", "size") == [
        (i, sizes[key]) for i, key in enumerate(KEYS)
    ]
    assert max_rows_per_task(joined_df) < NUM_ROWS / 10


def test_salted_row_number_spreads_hot_key_across_tasks(skewed):
    result_df = add_salted_row_number(skewed, "key", ["id"], lanes=64)
    expected = sorted(
        (key, n) for key, size in Counter(KEYS).items() for n in range(size)
    )
    assert collect_sorted(result_df, "key", "number") == expected
    assert max_rows_per_task(result_df) < NUM_ROWS / 10


@pytest.mark.parametrize("balanced", [False, True])
def test_map_groups_does_not_split_groups_across_batches(skewed, balanced):
    def compute_group_sizes(batch, bounds):
        yield {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}

    sizes_df = map_groups(
        skewed, ["key"], compute_group_sizes, "key bigint, size bigint", balanced
    )
    assert collect_sorted(sizes_df) == sorted(Counter(KEYS).items())


def test_each_block_pair_shares_exactly_one_tile(spark):
    blocks_by_tile = defaultdict(list)
    for block, *tile in collect_sorted(
        replicate_to_tiles(spark.range(5).toDF("block"), F.lit(5))
    ):
        blocks_by_tile[tuple(tile)].append(block)
    pairs = [list(pair) for pair in combinations(range(5), 2)]
    assert sorted(blocks_by_tile.values()) == sorted(
        [[block] for block in range(5)] + pairs
    )


@pytest.mark.parametrize(
    "most_words", [1_000, 5, 1], ids=["roomy", "overfull", "no filter"]
)
def test_fetched_documents_do_not_depend_on_filter_size(
    skewed, monkeypatch, most_words
):
    monkeypatch.setattr(fetching, "_MOST_WORDS", most_words)
    df = skewed.withColumnRenamed("key", "fingerprint")
    fetched_df = fetching.fetch_documents(df.union(df), df.filter("id % 60 = 1"))
    assert collect_sorted(fetched_df, "id") == [(i,) for i in range(1, NUM_ROWS, 60)]


@pytest.mark.parametrize(
    "plan", [plans.quality_scores, plans.toxicity_scores, plans.benchmark_overlap]
)
def test_scoring_and_search_run_in_one_pass_without_shuffle(spark, sample_dir, plan):
    with redirect_stdout(io.StringIO()) as stdout:
        plan(spark, sample_dir).explain()
    physical_plan = stdout.getvalue()
    assert (
        "Exchange" not in physical_plan and physical_plan.count("ArrowEvalPython") == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan
