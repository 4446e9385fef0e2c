"""Tests for the quality and toxicity classifiers, using known cases and held-out documents."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm import folding, plans
from duebook.llm.folding import get_normalized_variants
from duebook.llm.quality import fit_quality_rules, score_quality
from duebook.llm.rule_ensemble import fit_rules, evaluate_rule
from duebook.llm.support.training import (
    fit_lasso_logistic,
    sample_labelled_texts,
    sigmoid,
)
from duebook.llm.text_statistics import text_statistics
from duebook.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity
from duebook.sources.local import create_local_df
from duebook.sources.tables import table_path
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted

CLASSIFIERS = [
    (plans.quality_scores, "quality", 2, 4),
    (plans.toxicity_scores, "toxic", 0, 5),
]
CHARACTERS = st.sampled_from("al1$@!. \n\x85\xa0\u0301\u200b\u3000") | st.characters(
    codec="utf-8"
)


def create_labels_df(spark, rows, label_column):
    return create_local_df(spark, rows, {"doc_id": "bigint", label_column: "int"})


@pytest.mark.parametrize(("plan", "column", "fold", "folds"), CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, plan, column, fold, folds
):
    true_labels = dict(
        collect_sorted(plans.read(spark, sample_dir, "labels"), "doc_id", column)
    )
    scores = collect_sorted(plan(spark, sample_dir))
    held_out = {i for i, *_ in scores if zlib.crc32(str(i).encode()) % folds == fold}
    assert {i for i, is_held_out, *_ in scores if is_held_out} == held_out
    for label in (0, 1):
        predictions = [
            pred
            for i, *_, pred in scores
            if i in held_out and true_labels.get(i) == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.9

    flipped = [
        (i, 1 - label if i in held_out else label) for i, label in true_labels.items()
    ]
    create_labels_df(spark, flipped, column).write.parquet(
        table_path(tmp_path, "labels")
    )
    docs = plans.read(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    assert collect_sorted(plan(spark, str(tmp_path))) == scores


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (3, None), (4, "c"), (None, "d")]
    )
    labels = create_labels_df(
        spark, [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (None, 1)], "toxic"
    )
    assert collect_sorted(sample_labelled_texts(docs, labels, "toxic", 10)) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_texts(docs, labels, "toxic", 1).count() == 1


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 12))
    labels = (
        rng.random(2000) < sigmoid(2 * features[:, 0] - features[:, 1] + 1)
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, l1=60)
    gradient = (labels - sigmoid(features @ weights + intercept)) @ features
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert (
        gradient[:2] == pytest.approx([60, -60], rel=0.05)
        and np.abs(gradient[2:]).max() < 60
    )


def test_rules_learn_conjunction_and_spark_scores_match_numpy(spark):
    feature_matrix = np.random.default_rng(0).random((2000, 3))
    features = dict(zip("xyz", feature_matrix.T, strict=True))
    labels = ((features["x"] > 0.6) & (features["y"] < 0.3)).astype(int)
    model = fit_rules(features, labels, trees=30, depth=3, penalty=0.02)
    assert [(c.feature, c.above, round(c.threshold, 1)) for c in model.rules[0][0]] == [
        ("x", True, 0.6),
        ("y", False, 0.3),
    ]
    assert len(model.rules) <= 5

    features_df = create_local_df(
        spark, feature_matrix.tolist(), dict.fromkeys("xyz", "double")
    )
    scores = features_df.select(model.score(F.struct("*"))).toArrow()[0].to_numpy()
    margins = sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.rules
    )
    assert scores == pytest.approx(sigmoid(model.intercept + margins))
    assert ((scores > 0.5) == labels).all()


def test_text_statistics_match_expected_values(spark):
    docs = create_documents_df(
        spark, [(1, "Aé b c.\r\n\nAé b c.\r\n1234 #"), (2, None), (3, "x")]
    )
    text_stats, null_stats, _ = (
        row[0].asDict() for row in docs.select(text_statistics(spark)).collect()
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "lower_share": 6 / 25,
            "upper_share": 2 / 25,
            "digit_share": 4 / 25,
            "space_share": 10 / 25,
            "stop_share": 2 / 25,
            "emphasis_share": 0,
            "bracket_share": 0,
            "symbol_share": 1 / 25,
            "words": 7,
            "mean_word_bytes": 2,
            "short_word_share": 6 / 7,
            "distinct_word_share": 4 / 7,
            "top_word_share": 2 / 7,
            "repeated_trigram_share": 1 / 5,
            "lines": 3,
            "words_per_line": 7 / 3,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )


@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [
        (fit_quality_rules, score_quality, "quality"),
        (fit_lexicon, score_toxicity, "toxic"),
    ],
)
@pytest.mark.parametrize(
    "labels", [[], [(9001, 1)], [(9001, 0), (9006, 1), (9007, 0), (9008, 1)]]
)
def test_handles_edge_case_rows_and_few_labels(spark, fit, score, column, labels):
    docs = with_clashing_columns(create_documents_df(spark, edge_case_documents()))
    model = fit(docs, with_clashing_columns(create_labels_df(spark, labels, column)))
    scored_df = score(docs, model)
    assert_columns_preserved(scored_df, replaced=["score"])
    scores = collect_sorted(scored_df, "doc_id", "text", "score")
    assert [row[:2] for row in scores] == sort_rows(edge_case_documents())
    assert all(0 < value < 1 for *_, value in scores)
    assert len({value for _, text, value in scores if not text}) == 1
    assert score(create_documents_df(spark, []), model).collect() == []


# The insults below and their obfuscated spellings are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You  DOLT!!\nGo.", [" you dolt go "]),
        ("dоlт ｄｏｌｔ 𝐝𝐨𝐥𝐭 do​l̶t", [" dolt dolt dolt dolt "]),
        ("d0l7 $n@k3 0af$$$ @oaf", [" dolt snake oaf oaf "]),
        ("do1t n1twit", [" doit nitwit ", " dolt nltwit "]),
        ("455 costs $5, café", [" 455 costs 5 café "]),
        ("", [" "]),
    ],
)
def test_normalizes_text(text, expected):
    assert get_normalized_variants(text) == expected


@settings(max_examples=1000, deadline=None)
@given(st.text(CHARACTERS))
def test_chunked_normalization_matches_unchunked(text):
    expected = get_normalized_variants(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folding, "_PIECE_CHARACTERS", 0)
        assert get_normalized_variants(text) == expected


def test_normalization_strips_long_runs_of_combining_marks_without_hanging():
    # The text is deliberately corrupted for this test.
    combining_marks = (
        "\N{COMBINING ACUTE ACCENT}\N{COMBINING GRAVE ACCENT BELOW}" * 500_000
    )
    assert get_normalized_variants(
        f"d{combining_marks}olt cafe\N{COMBINING ACUTE ACCENT}"
    ) == [" dolt café "]


def test_scores_and_filters_with_custom_lexicon(spark):
    lexicon = Lexicon(
        {"dolt": 4, "Snake": 2, "nitwit*": 1, "get lost": 3}, ["snake oil"], bias=-3
    )
    cases = {
        "Dо1t, dolt!": (8, 2, ["dolt"]),
        "doltish Adolt nitwit": (0, 3, []),
        "n1twits, get\nlost": (4, 3, ["get lost", "nitwit*"]),
        "snake-oil": (0, 2, []),
        "snake snake oil snake": (4, 4, ["Snake"]),
        "dolt " + generate_text(1, 999): (4, 1000, ["dolt"]),
    }
    docs = with_clashing_columns(create_documents_df(spark, enumerate(cases)))
    for row in score_toxicity(docs, lexicon).collect():
        weight, word_count, terms = cases[row.text]
        assert row.score == pytest.approx(
            sigmoid(weight / math.sqrt(1 + word_count / 100) - 3)
        )
        assert row.toxic_terms == terms
    filtered_df = drop_toxic(docs, lexicon)
    assert collect_sorted(filtered_df, "doc_id") == [(1,), (3,), (5,)]
    assert_columns_preserved(filtered_df)


def test_lexicon_learns_stem_and_exception(spark):
    toxic = [
        f"{generate_text(i, 50)} grob{generate_text(-i, 1)} grob{generate_text((i, 1), 1)}"
        for i in range(1, 61)
    ]
    clean = [
        generate_text(i, 50) + " grobian" * (i % 100 == 0) for i in range(100, 600)
    ]
    labels = create_labels_df(
        spark, enumerate([1] * len(toxic) + [0] * len(clean)), "toxic"
    )
    lexicon = fit_lexicon(create_documents_df(spark, enumerate(toxic + clean)), labels)
    assert max(lexicon.weights, key=lexicon.weights.get) == "grob*"
    unseen_df = create_documents_df(
        spark, [(1, "such gr0bnik grobbery"), (2, "a grobian met a Grobian")]
    )
    assert collect_sorted(drop_toxic(unseen_df, lexicon), "doc_id") == [(2,)]
