"""Prepare a text corpus for training. Each command reads Parquet and writes a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from duebook.cli import session
from duebook.llm import (
    decontamination,
    embedding_dedup,
    minhash_dedup,
    packing,
    plans,
    quality,
    sharding,
    suffix_dedup,
    toxicity,
)
from duebook.llm.preferences import format_preferences
from duebook.llm.rule_ensemble import RuleEnsemble
from duebook.llm.token_counts import TokenCountCache, count_tokens
from duebook.llm.tokenizer import DEFAULT_VOCAB_FILE, Tokenizer
from duebook.sources.files import FileSystem

type Step = Callable[[DataFrame, Namespace], DataFrame]

# (default value, help text). A default of None marks the option as required.
type Option = tuple[object, str]

_CLASSIFIER_OPTIONS: dict[str, Option] = {
    "labels": (
        "",
        "learn from this table of doc_id and 0 or 1 in the column toxic or quality",
    ),
    "model": ("", "a JSON file: created if --labels is given, and otherwise read"),
}
_TOKENIZER_OPTION: Option = (
    DEFAULT_VOCAB_FILE,
    "a .json or .model vocabulary, as a path or in TOKENIZER_DIR",
)

_COMMANDS: dict[str, tuple[Step, dict[str, Option]]] = {}


def _register_command(name: str, **options: Option) -> Callable[[Step], Step]:
    def register(step: Step) -> Step:
        _COMMANDS[name] = step, options
        return step

    return register


def _read_side_input(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def _fit_or_load_classifier[M: (toxicity.Lexicon, RuleEnsemble)](
    model_cls: type[M],
    fit: Callable[[DataFrame, DataFrame], M],
    docs: DataFrame,
    args: Namespace,
) -> M:
    """Fit a model on ``--labels``, saving it to ``--model`` if set. Without labels, load it."""
    fs = FileSystem(docs.sparkSession, args.model)
    if not args.labels:
        return model_cls.from_json(fs.read_bytes(args.model))
    if args.model and fs.exists(args.model):
        raise FileExistsError(f"{args.model} exists; leave out --labels to use it")
    model = fit(docs, _read_side_input(docs, args.labels))
    if args.model:
        fs.publish(args.model, model.to_json().encode())
    return model


@_register_command(
    "toxicity",
    **_CLASSIFIER_OPTIONS,
    threshold=(plans.TOXICITY_THRESHOLD, "drop from this score"),
)
def _toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fit or load a toxicity lexicon and drop the documents it flags as toxic."""
    lexicon = _fit_or_load_classifier(
        toxicity.Lexicon, toxicity.fit_lexicon, docs, args
    )
    return toxicity.drop_toxic(docs, lexicon, args.threshold)


@_register_command("quality", **_CLASSIFIER_OPTIONS)
def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fit or load quality rules, print them, and score each document."""
    print(
        rules := _fit_or_load_classifier(
            RuleEnsemble, quality.fit_quality_rules, docs, args
        )
    )
    return quality.score_quality(docs, rules)


@_register_command(
    "near-dedup",
    threshold=(minhash_dedup.DEFAULT_SIMILARITY.threshold, "the least similarity"),
)
def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return minhash_dedup.drop_near_duplicates(
        docs, minhash_dedup.SimilarityConfig(args.threshold)
    )


@_register_command(
    "suffix-dedup", window=(suffix_dedup.WINDOW, "the shortest passage, in bytes")
)
def _suffix_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every passage that occurs more than once."""
    return suffix_dedup.remove_repeats(docs, args.window)


@_register_command(
    "embedding-dedup",
    threshold=(embedding_dedup.THRESHOLD, "the least cosine"),
    within=("", "link only rows that agree in this column"),
)
def _embedding_dedup(embeddings_df: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate vectors in a table with vec_id and embedding columns."""
    return embedding_dedup.link_embeddings(embeddings_df, args.threshold, args.within)


@_register_command(
    "decontaminate",
    benchmark=(None, "a table of item_id and text"),
    window=(decontamination.WINDOW, "the shortest quotation, in words"),
)
def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark."""
    return decontamination.drop_contaminated(
        docs, _read_side_input(docs, args.benchmark), args.window
    )


@_register_command(
    "count-tokens",
    cache=(None, "a folder that keeps the counts"),
    tokenizer=_TOKENIZER_OPTION,
)
def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's tokens, encoding only texts that aren't already cached."""
    cache = TokenCountCache(docs.sparkSession, args.cache)
    return count_tokens(docs, Tokenizer.load(args.tokenizer), cache)


@_register_command(
    "pack",
    capacity=(packing.MAX_SEQUENCE_LENGTH, "tokens per sequence"),
    end_id=(0, "the id that ends a document"),
    tokenizer=_TOKENIZER_OPTION,
)
def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    tokenizer = Tokenizer.load(args.tokenizer)
    chunks_df = packing.chunk_documents(docs, tokenizer, args.capacity, args.end_id)
    return packing.assemble_sequences(packing.pack_chunks(chunks_df, args.capacity))


@_register_command("shard", shards=(plans.NUM_SHARDS, "how many"))
def _shard(docs: DataFrame, args: Namespace) -> DataFrame:
    """Partition the documents into equal-sized shards, one folder per shard."""
    return sharding.assign_shards(docs, args.shards)


@_register_command(
    "preferences",
    rejected=(None, "the rejected conversations"),
    tokenizer=_TOKENIZER_OPTION,
)
def _preferences(chosen_df: DataFrame, args: Namespace) -> DataFrame:
    """Pair the input's conversations with rejected ones, as prompts and masked completions."""
    rejected_df = _read_side_input(chosen_df, args.rejected)
    return format_preferences(chosen_df, rejected_df, Tokenizer.load(args.tokenizer))


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = ArgumentParser(prog="duebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    path_options = {
        "input": (None, "the table to work on"),
        "output": (None, "a folder to create"),
    }
    for name, (step, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        for option, (default, help_text) in (path_options | options).items():
            flag = f"--{option.replace('_', '-')}"
            add_argument = subparser.add_argument
            if default is None:
                add_argument(flag, required=True, metavar="PATH", help=help_text)
            else:
                add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"{help_text} (%(default)r)",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, validating its arguments before starting Spark."""
    args = build_parser().parse_args(argv)
    if "model" in args and not (args.labels or args.model):
        build_parser().error(f"{args.command} needs --labels, --model or both")
    with session(f"duebook.llm {args.command}") as spark:
        result_df = args.step(spark.read.parquet(args.input), args)
        if args.step is _shard:
            sharding.write_shards(result_df, args.output)
        else:
            result_df.write.parquet(args.output)
