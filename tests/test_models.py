"""Compare models with brute-force references, and with simple baselines on held-out loans."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duebook.models import age_vintage, outliers, predictions
from duebook.models.k_means import Centres
from duebook.models.roll_chain import RollChain
from duebook.models.scorecard import Feature, Scorecard
from duebook.plans import forecasts, inputs, sql
from duebook.sources.local import create_local_df
from duebook.sources.scratch import materialize
from tests.support.checks import collect_sorted, run_sql
from tests.support.rows import loan_history_rows, month, create_silver_df_with_nulls

BOTH_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_loan_months(data_dir):
    loan_months = run_sql(data_dir, sql.load("silver_loan_months")).to_pandas()
    return loan_months.assign(
        bad=loan_months.dpd >= 30, missed=loan_months.installments_missed.clip(0, 10)
    )


def join_on_later_mob(loan_months, mob, later_mob):
    earliest = loan_months.sort_values("snapshot_date").drop_duplicates(
        ["loan_id", "mob"]
    )
    early = earliest[earliest.mob == mob]
    late = earliest[earliest.mob == later_mob]
    joined = early.merge(late, on="loan_id", suffixes=("", "_later"))
    return joined[joined.snapshot_date_later > joined.snapshot_date].sort_values(
        "loan_id"
    )


def to_tuples(df, *columns):
    return list(df[list(columns)].itertuples(index=False, name=None))


def mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def roc_auc(scores, is_bad):
    scores = np.asarray(scores)
    is_bad = np.asarray(is_bad)
    return (np.sign(scores[is_bad][:, None] - scores[~is_bad]).mean() + 1) / 2


def test_early_label_model_beats_base_rate_and_dpd_baselines(spark, sample_dir):
    split_date = date(2024, 4, 1)
    loans = join_on_later_mob(load_loan_months(sample_dir), 3, 6)
    train = loans[loans.snapshot_date_later <= split_date]
    held_out = loans[loans.snapshot_date >= split_date]
    scored = collect_sorted(forecasts.early_label_model(spark, sample_dir))
    assert [row[:-1] for row in scored] == to_tuples(
        held_out, "loan_id", "snapshot_date", "bad_later"
    )

    scores = [row[-1] for row in scored]
    actual = held_out.bad_later
    assert mean_squared_error(scores, actual) <= 0.92 * mean_squared_error(
        train.bad_later.mean(), actual
    )
    assert roc_auc(scores, actual) >= roc_auc(held_out.dpd.fillna(0), actual)


def test_severity_model_beats_no_change_baseline(spark, sample_dir):
    loans = join_on_later_mob(load_loan_months(sample_dir), 6, 10)
    held_out = loans[loans.snapshot_date >= date(2024, 3, 1)]
    scored = collect_sorted(forecasts.final_missed_model(spark, sample_dir))
    expected = to_tuples(held_out, "loan_id", "snapshot_date", "missed", "missed_later")
    assert [row[:-1] for row in scored] == expected

    predicted = [row[-1] for row in scored]
    actual = held_out.missed_later
    assert mean_squared_error(predicted, actual) <= 0.95 * mean_squared_error(
        held_out.missed, actual
    )


def test_next_month_model_beats_base_rate_given_current_bad_flag(spark, sample_dir):
    loan_months = load_loan_months(sample_dir)
    join_keys = ["loan_id", "snapshot_date"]
    previous_month = (
        pd.to_datetime(loan_months.snapshot_date) - pd.DateOffset(months=1)
    ).dt.date
    next_outcomes = loan_months.assign(
        snapshot_date=previous_month, bad_next=loan_months.bad.astype(float)
    )
    joined = loan_months.merge(
        next_outcomes[[*join_keys, "bad_next"]], on=join_keys, how="left"
    ).sort_values(join_keys)
    is_held_out = joined.snapshot_date >= date(2024, 6, 1)
    held_out = joined[is_held_out]
    base_rates = joined[~is_held_out].groupby("bad").bad_next.mean()

    scored = (
        forecasts.next_month_bad_model(spark, sample_dir)
        .toPandas()
        .sort_values(join_keys)
    )
    assert to_tuples(scored, *join_keys, "bad_now") == to_tuples(
        held_out, *join_keys, "bad"
    )
    np.testing.assert_array_equal(scored.bad_next, held_out.bad_next)
    labelled = scored.dropna(subset="bad_next")
    baseline_mse = mean_squared_error(
        (labelled.bad_now == 1).map(base_rates), labelled.bad_next
    )
    assert mean_squared_error(labelled.score, labelled.bad_next) <= 0.99 * baseline_mse


@pytest.mark.parametrize(
    ("predict", "top"),
    [
        (predictions.predict_label, 1),
        (predictions.predict_next_month, 1),
        (predictions.predict_final_missed, 10),
    ],
)
def test_future_data_does_not_leak_into_scores(spark, awkward_dir, predict, top):
    split_date = month(15)
    silver_df = materialize(inputs.load_silver_rows(spark, awkward_dir))
    columns = ["overdue_amt", "paid_amt", "installments_missed", "dpd"]
    future_overrides = {
        name: F.expr(f"if(snapshot_date > '{split_date}', 77, {name})")
        for name in columns
    }

    def get_split_date_scores(df):
        scored = collect_sorted(predict(df, split_date))
        assert all(0 <= row[-1] <= top for row in scored)
        return {row[0]: row[-1] for row in scored if row[1] == split_date}

    scores = get_split_date_scores(silver_df)
    assert scores and get_split_date_scores(
        silver_df.withColumns(future_overrides)
    ) == pytest.approx(scores)


def test_scorecard_recovers_logistic_coefficients(spark):
    train_df = spark.range(60_000).selectExpr("id % 2 AS a", "id % 3 AS b")
    target = F.expr("1 / (1 + exp(2 - 1.5 * a + 0.5 * b))")
    model = Scorecard.fit(
        train_df, [Feature("a", "a"), Feature("b", "b", top=2)], target
    )
    assert [model.intercept, *model.points.values()] == pytest.approx(
        [-2, 1.5, -0.5], abs=0.01
    )


def reference_bucket_forecast(data_dir, bucket_counts, months, absorbing=()):
    """Yield each month's loan counts by bucket, applying observed transitions one at a time."""
    transitions, source_totals = Counter(), Counter()
    for _, source, target, loan_count, _ in collect_sorted(
        run_sql(data_dir, sql.load("roll_rate_matrix"))
    ):
        if source not in absorbing:
            transitions[source, target] += loan_count
            source_totals[source] += loan_count
    for _ in range(months):
        next_counts = Counter(
            {
                bucket: count
                for bucket, count in bucket_counts.items()
                if not source_totals[bucket]
            }
        )
        for (source, target), loan_count in transitions.items():
            next_counts[target] += (
                bucket_counts.get(source, 0) * loan_count / source_totals[source]
            )
        yield (bucket_counts := next_counts)


@BOTH_DATASETS
def test_default_probabilities_match_long_run_forecast(spark, data_dir):
    probabilities = collect_sorted(forecasts.eventual_default_chance(spark, data_dir))
    assert [row[0] for row in probabilities] == [
        "1-29",
        "30-59",
        "60-89",
        "current",
        "unknown",
    ]
    for bucket, _, probability in probabilities:
        *_, final_distribution = reference_bucket_forecast(
            data_dir, {bucket: 1}, 2000, absorbing=["90+"]
        )
        assert probability == pytest.approx(final_distribution["90+"])


def test_buckets_in_closed_cycle_have_zero_default_probability():
    transitions = np.zeros((7, 7))
    transitions[0, 1] = transitions[1, 0] = transitions[2, 0] = transitions[2, 4] = 1
    probabilities = RollChain(transitions, np.zeros(7)).default_chances()
    assert probabilities.tolist() == [0, 0, 0.5, 0, 1, 0, 0]


@BOTH_DATASETS
def test_bucket_forecast_applies_roll_rates_to_latest_snapshot(spark, data_dir):
    ageing = collect_sorted(run_sql(data_dir, sql.load("arrears_ageing")))
    initial_counts = {
        bucket: loan_count for day, bucket, loan_count, *_ in ageing if day == month(24)
    }
    expected = list(reference_bucket_forecast(data_dir, initial_counts, 12))
    forecast = collect_sorted(forecasts.bucket_mix_forecast(spark, data_dir))
    assert len(forecast) == 84
    for months_ahead, bucket, loan_count in forecast:
        assert loan_count == pytest.approx(expected[months_ahead - 1][bucket])


@BOTH_DATASETS
def test_age_and_vintage_factors_reproduce_marginal_totals(spark, data_dir):
    fitted = forecasts.age_vintage_effects(spark, data_dir).toArrow()
    columns = "vintage", "mob", "row_count", "bad_rows"
    curves = collect_sorted(run_sql(data_dir, sql.load("vintage_curves")), *columns)
    assert collect_sorted(fitted, *columns) == [
        row for row in curves if 1 <= row[1] <= 10
    ]

    cells = fitted.to_pandas().eval("fitted_rows = row_count * fitted_rate")
    np.testing.assert_allclose(
        cells.fitted_rate, cells.vintage_factor * cells.mob_factor
    )
    for dimension in ("vintage", "mob"):
        grouped = cells.groupby(dimension)
        assert grouped[f"{dimension}_factor"].nunique().max() == 1
        np.testing.assert_allclose(
            grouped.fitted_rows.sum(), grouped.bad_rows.sum(), 1e-3, 1e-2
        )


def test_fit_factors_approximates_marginals_when_no_finite_solution_exists():
    row_counts = np.array([[50.0, 50], [50, 0]])
    bad_counts = np.array([[0.0, 9], [4, 0]])
    fitted = row_counts * np.outer(*age_vintage.fit_factors(row_counts, bad_counts))
    for axis in (0, 1):
        np.testing.assert_allclose(fitted.sum(axis), bad_counts.sum(axis), 1e-3, 1e-2)


@BOTH_DATASETS
def test_clusters_have_lower_inertia_than_last_month_baseline(spark, data_dir):
    silver = run_sql(data_dir, sql.load("silver_backfill")).to_pandas()
    max_missed = silver.pivot_table("installments_missed", "loan_id", "mob", "max")
    patterns = max_missed[list(range(1, 11))].dropna().clip(0, 10).astype(int)
    clustered = collect_sorted(forecasts.repayment_pattern_clusters(spark, data_dir))
    assert [row[:2] for row in clustered] == list(
        patterns.astype(str).T.agg(",".join).items()
    )

    def compute_inertia(groups):
        return (
            (patterns - patterns.groupby(np.array(groups)).transform("mean")) ** 2
        ).values.sum()

    clusters = [row[2] for row in clustered]
    assert set(clusters) <= set(range(5))
    assert compute_inertia(clusters) <= 0.7 * compute_inertia(
        patterns[10].clip(upper=4)
    )


def test_k_means_finds_minority_cluster_in_imbalanced_data(spark):
    common = [[1000 * (n % 2) + n // 2 % 35, n // 70] for n in range(2450)]
    rare = [[500 + n % 20, 5000 + n // 20] for n in range(400)]
    points_df = create_local_df(spark, zip(common * 2 + rare), {"point": "array<int>"})
    centres = Centres.fit(points_df, "point", clusters=3)
    assert centres.settled and centres.points.tolist() == [
        [17, 17],
        [1017, 17],
        [509.5, 5009.5],
    ]


def test_k_means_reports_non_convergence(spark, caplog):
    points_df = spark.range(1000).select(F.array("id").alias("point"))
    assert not Centres.fit(points_df, "point", clusters=4, most_passes=2).settled
    assert "still moving after 2 passes" in caplog.text


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    points_df = create_local_df(spark, zip([[1], [1], [5]]), {"point": "array<int>"})
    assert Centres.fit(points_df, "point", clusters=5).points.tolist() == [[1], [5]]


def test_loan_with_injected_error_is_top_outlier(spark):
    rows = [row for i in range(40) for row in loan_history_rows(f"L{i}", [0] * 6)]
    for row in rows:
        row["balance"] = str(1000 - 100 * int(row["installment_num"]))
    rows[17]["loan_amt"] = "100000"
    ranked_df = outliers.rank_outlier_loans(create_silver_df_with_nulls(spark, rows))
    first, second = ranked_df.take(2)
    assert (first.rank_no, first.loan_id, first.snapshot_date) == (1, "L2", month(7))
    assert first.main_reason == "principal_change" and first.score > 2 * second.score


def test_loan_consistently_reported_in_cents_is_top_outlier(spark):
    rows = [row for i in range(40) for row in loan_history_rows(f"L{i}", [0] * 6)]
    rows += loan_history_rows(
        "cents", [0] * 6, loan_amt=1e5, due_amt=1e4, paid_amt=1e4, balance=4e4
    )
    first, second = outliers.rank_outlier_loans(
        create_silver_df_with_nulls(spark, rows)
    ).take(2)
    assert (first.loan_id, first.main_reason, second.score) == ("cents", "principal", 0)


def test_outlier_ranking_ignores_missing_values_and_flags_invalid_tenure(spark):
    rows = [row for i in range(40) for row in loan_history_rows(f"L{i}", [0] * 6)]
    rows[2]["balance"], rows[9]["loan_amt"], rows[15]["paid_amt"] = "N/A", None, "NaN"
    rows += loan_history_rows("broken", [0] * 6, tenure=-1)
    first, second = outliers.rank_outlier_loans(
        create_silver_df_with_nulls(spark, rows)
    ).take(2)
    assert (first.loan_id, first.main_reason, second.score) == ("broken", "tenure", 0)


def test_outlier_ranking_reports_latest_month_on_tied_scores(spark):
    rows = [row for i in range(40) for row in loan_history_rows(f"L{i}", [0] * 6)]
    rows[1]["tenure"] = rows[3]["tenure"] = "1000"
    first, second = outliers.rank_outlier_loans(
        create_silver_df_with_nulls(spark, rows)
    ).take(2)
    assert (first.loan_id, first.snapshot_date, first.main_reason) == (
        "L0",
        month(5),
        "tenure",
    )
    assert (second.snapshot_date, second.main_reason) == (
        month(7),
        "unexplained_balance",
    )


def test_outlier_ranking_includes_all_loans_despite_malformed_amounts(
    spark, awkward_dir
):
    ranked = collect_sorted(
        forecasts.unusual_loan_histories(spark, awkward_dir), "rank_no", "score"
    )
    ranks, scores = zip(*ranked, strict=True)
    assert (
        len(scores) == load_loan_months(awkward_dir).loan_id.nunique()
        and np.isfinite(scores).all()
    )
    assert list(ranks) == [
        1 + sum(other > score for other in scores) for score in scores
    ]
