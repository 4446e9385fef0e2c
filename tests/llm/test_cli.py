"""End-to-end CLI tests, including chaining each command's output into the next."""

import pytest

from duebook.llm.cli import main
from duebook.sources.local import create_local_df
from duebook.sources.tables import table_path
from tests.llm.corpora import create_documents_df, library_ids, generate_text
from tests.support.checks import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, expanding @ to tmp_path, and reads its output."""

    def run_command(command):
        output_path = str(tmp_path / command.split()[0])
        main([*command.replace("@", f"{tmp_path}/").split(), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def store(spark, tmp_path):
    return lambda name, rows, **schema: create_local_df(
        spark, rows, schema
    ).write.parquet(str(tmp_path / name))


def test_chained_commands_produce_shards_and_sequences(spark, tmp_path, run, store):
    texts = [
        generate_text(0, 40),
        generate_text(0, 40),
        generate_text(2, 40),
        f"{generate_text(3, 5)} {'=' * 40}",
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    store("labels", [(0, 0, 1)], doc_id="bigint", toxic="int", quality="int")
    store("items", [(1, generate_text(2, 4))], item_id="bigint", text="string")

    run("toxicity --input @docs --labels @labels")
    run("near-dedup --input @toxicity")
    run("suffix-dedup --input @near-dedup --window 30")
    run("decontaminate --input @suffix-dedup --benchmark @items")
    run("quality --input @decontaminate --labels @labels")
    expected_rows = [(0, texts[0]), (3, texts[3].rstrip("="))]
    assert (
        collect_sorted(run("shard --input @quality --shards 2"), "doc_id", "text")
        == expected_rows
    )

    ids = [library_ids(text) for _, text in expected_rows]
    counts_df = run("count-tokens --input @shard --cache @cache")
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (0, len(ids[0])),
        (3, len(ids[1])),
    ]
    sequences_df = run("pack --input @shard --end-id 50256")
    assert collect_sorted(sequences_df, "input_ids") == [
        ([*ids[0], 50256, *ids[1], 50256],)
    ]


@pytest.mark.parametrize("command", ["toxicity", "quality"])
def test_saved_model_matches_fitted_model(spark, sample_dir, tmp_path, run, command):
    base_command = f"{command} --input {table_path(sample_dir, 'documents')} --model {tmp_path}/model.json"
    train_command = f"{base_command} --labels {table_path(sample_dir, 'labels')}"
    expected_df = run(train_command)
    rerun_path = str(tmp_path / "again")
    main([*base_command.split(), "--output", rerun_path])
    assert collect_sorted(spark.read.parquet(rerun_path)) == collect_sorted(expected_df)
    with pytest.raises(FileExistsError):
        run(train_command)


def test_custom_lexicon_does_not_require_labels(tmp_path, run, store):
    # The insult is synthetic test data.
    store("docs", [(1, "you d0lt"), (2, "good day")], doc_id="bigint", text="string")
    (tmp_path / "lexicon.json").write_text('{"weights": {"dolt": 5}}')
    assert collect_sorted(
        run("toxicity --input @docs --model @lexicon.json"), "doc_id"
    ) == [(2,)]
    with pytest.raises(SystemExit):
        run("toxicity --input @docs")


def test_embedding_dedup_and_preferences_commands(run, store):
    store(
        "vectors",
        [(1, [1.0, 0.0]), (2, [1.0, 0.3])],
        vec_id="int",
        embedding="array<float>",
    )
    assert (
        run("embedding-dedup --input @vectors --threshold 0.9").filter("kept").count()
        == 1
    )

    # The conversations are synthetic test data.
    for name in ("good", "bad"):
        turns = [("a", 0, "user", "Well?"), ("a", 1, "assistant", name)]
        store(name, turns, conv_id="string", turn="int", role="string", text="string")
    pairs_df = run("preferences --input @good --rejected @bad")
    assert collect_sorted(pairs_df, "conv_id", "status", "prompt_turns") == [
        ("a", "ok", 1)
    ]
