"""Tests that each corpus pipeline stage handles its target rows and leaves others unchanged."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from duebook.sources.local import create_local_df
from duebook.sources.scratch import materialize
from duebook.sources.tables import table_path
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    replace_words,
    library_ids,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 20)
CLEAN = [(i, generate_text(i, 80)) for i in range(200)]
# The insult is synthetic test data.
TOXIC = [(i, f"grobnik {generate_text(i, 60)} gr0bnik") for i in range(200, 230)]
DUPLICATE_DOCS = [(300, CLEAN[0][1]), (301, replace_words(CLEAN[1][1], 0, 1))]
SHARED_PASSAGE_DOCS = [
    (i, f"{generate_text(i, 70)} {delimiter}{PASSAGE}{delimiter}")
    for i, delimiter in ((400, "*"), (401, "#"))
]
CONTAMINATED_DOCS = [(500, f"{generate_text(500, 70)} {QUESTION}")]


def write_corpus(spark, data_dir, rows):
    docs = with_clashing_columns(
        create_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    )
    label_rows = [(i, 0) for i, _ in CLEAN[:150]] + [(i, 1) for i, _ in TOXIC[:20]]
    labels = create_local_df(spark, label_rows, {"doc_id": "bigint", "toxic": "int"})
    benchmark_df = create_local_df(
        spark, [(1, QUESTION)], {"item_id": "bigint", "text": "string"}
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_produces_expected_output(spark, tmp_path):
    edge_cases = edge_case_documents()
    docs = write_corpus(
        spark,
        tmp_path,
        CLEAN
        + TOXIC
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + edge_cases,
    )
    deduplicated = CLEAN + list(set(edge_cases) - {(None, None), (9002, "")})
    passage_removed = [
        (i, text.replace(PASSAGE, "")) for i, text in SHARED_PASSAGE_DOCS
    ]
    expected = [
        CLEAN + edge_cases + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        deduplicated + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        deduplicated + passage_removed + CONTAMINATED_DOCS,
        deduplicated + passage_removed,
    ]

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), rows in zip(filter_stages, expected, strict=True):
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected_rows = sort_rows(
            (i, text, text if text is None else len(text)) for i, text in rows
        )
        assert collect_sorted(docs, "doc_id", "text", "n_chars") == expected_rows, name
        assert docs.dtypes == input_df.dtypes
        assert_columns_preserved(docs)

    packed = collect_sorted(
        pack(spark, docs, str(tmp_path)), "doc_id", "piece", "length", "ids_crc32"
    )
    assert sum(row[2] for row in packed) == sum(
        len(library_ids(t)) + 1 for _, t in expected[-1]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted(result_df, "doc_id", "piece", "length", "ids_crc32") == packed


def test_task_retries_do_not_change_results(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = write_corpus(
        spark, tmp_path, CLEAN[:20] + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    ).select("doc_id", "text")
    flaky_df = docs.repartition(3).mapInArrow(fail_first_attempt, docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        results = (
            collect_sorted(stage(spark, df, str(tmp_path))) for df in (docs, flaky_df)
        )
        assert next(results) == next(results), name


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_input(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
