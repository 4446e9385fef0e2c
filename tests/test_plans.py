"""Compare each plan with its reference SQL on the sample, edge-case and empty datasets."""

import pyarrow as pa
import pytest

from duebook.plans import sql
from duebook.plans.catalog import all_plans
from tests.support.checks import assert_same_table, run_sql
from tests.support.session import started, with_settings

PLANS = all_plans()
WITH_SQL = [name for name in PLANS if sql.exists(name)]
WITHOUT_SQL = [name for name in PLANS if name not in WITH_SQL]

# Results must not depend on cluster configuration, so the edge-case dataset uses different settings.
ALTERNATE_SETTINGS = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Reports that list every month or bucket, whether or not there are loans.
EMPTY_INPUT_ROW_COUNTS = {"approx_distinct_borrowers": 24, "bucket_mix_forecast": 84}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, selected_cases):
    sessions = {
        "sample": spark,
        "awkward": with_settings(spark, ALTERNATE_SETTINGS),
        "empty": spark,
    }

    def run_plan(case: tuple[str, str]) -> pa.Table:
        name, dataset = case
        return PLANS[name](sessions[dataset], folders[dataset]).toArrow()

    with started(
        ((case["name"], case["data"]) for case in selected_cases), run_plan
    ) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], sql.load(name))
    assert data == "empty" or expected.num_rows > 0
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_models_handle_empty_input(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
